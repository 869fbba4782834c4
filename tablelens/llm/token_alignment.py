"""Which tokens of two tokenizers stand for the same bytes, and how usual each such pairing is.

Both tokenizers cut a text into tokens that cover its bytes. Where tokens of
both end, the text falls into groups; within a group, tokens that share bytes
are linked. No token of either reaches over a space that follows a visible
character, so a text is aligned word by word, and a worker remembers the words
that it has seen.

How many documents link a pair is known only when all are read. Documents are
therefore dealt to blocks: a block asks once for each pair that its words link,
and adds up the answers for its documents.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tablelens.llm.batches import ROWS_AT_ONCE, slices
from tablelens.llm.bpe_codec import byte_characters

#: A space where a text may be cut: one that follows a visible character. The space belongs to the word after it.
CUT = re.compile(r" (?<=\S )")
#: A block is full once it has so many words, repeats included.
BLOCK_WORDS = 1_000_000
#: Distinct words that one Python worker remembers from block to block.
REMEMBERED = 250_000


class ByteLevelTokens:
    """A byte-level BPE tokenizer from the JSON file of the tokenizers library. Its special tokens are plain text here.

    The ids must follow the order of the merges, so that they serve as ranks for the faster tiktoken.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        names = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged)]
        if names[256:] != merged:
            raise ValueError(f"{path}: ids do not follow the order of the merges")
        to_byte = {character: byte for byte, character in enumerate(byte_characters())}
        self.data = [bytes(map(to_byte.__getitem__, name)) for name in names]
        ranks = {data: rank for rank, data in enumerate(self.data)}
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode_ordinary(" " + word) for word in words]


class PieceTokens:
    """A SentencePiece tokenizer that puts a space before each text itself and falls back to bytes."""

    def __init__(self, path: str):
        self.tokenizer = SentencePieceProcessor(model_file=path)
        ids = range(self.tokenizer.get_piece_size())
        names = [self.tokenizer.id_to_piece(i) for i in ids]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{path}: has pieces that reach over a space")
        self.data = [bytes([int(name[1:-1], 16)]) if self.tokenizer.is_byte(i) else name.replace("▁", " ").encode() for i, name in zip(ids, names)]

    def encode(self, words: list[str]) -> list[list[int]]:
        # An empty text would not get its space.
        space = [self.tokenizer.piece_to_id("▁")]
        return [ids or space for ids in self.tokenizer.encode(words, num_threads=1)]


def links(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """The places of all pairs of tokens that share bytes, for the token lengths of one group."""
    i = j = 0
    left_a, left_b = a[0], b[0]
    while True:
        yield i, j
        both = min(left_a, left_b)
        left_a, left_b = left_a - both, left_b - both
        if not left_a:
            i += 1
            if i == len(a):
                return
            left_a = a[i]
        if not left_b:
            j += 1
            left_b = b[j]


#: Tokens of both sides, groups, the groups as text, and the links as packed numbers that hold both ids.
Word = tuple[int, int, int, str, bytes]


def align_word(a: list[int], b: list[int], lengths_a: list[int], lengths_b: list[int]) -> Word:
    """Two token sequences of the same bytes, cut into groups at the offsets where tokens of both end."""
    sizes_a, sizes_b = [lengths_a[i] for i in a], [lengths_b[i] for i in b]
    if sizes_a == sizes_b:  # every token is a group with its counterpart
        both = list(zip(a, b))
        return len(a), len(a), len(a), ";".join([f"{i}|{j}" for i, j in both]), array("q", [i << 32 | j for i, j in both]).tobytes()
    ends_a, ends_b = dict(zip(accumulate(sizes_a), count(1))), dict(zip(accumulate(sizes_b), count(1)))
    groups, pairs, at_a, at_b = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_a, to_b = ends_a[end], ends_b[end]
        if to_a - at_a == to_b - at_b == 1:
            groups.append(f"{a[at_a]}|{b[at_b]}")
            pairs.append(a[at_a] << 32 | b[at_b])
        else:
            ids_a, ids_b = a[at_a:to_a], b[at_b:to_b]
            groups.append(",".join(map(str, ids_a)) + "|" + ",".join(map(str, ids_b)))
            pairs += [ids_a[i] << 32 | ids_b[j] for i, j in links(sizes_a[at_a:to_a], sizes_b[at_b:to_b])]
        at_a, at_b = to_a, to_b
    return len(a), len(b), len(groups), ";".join(groups), array("q", pairs).tobytes()


#: Stands for a word of which a tokenizer changes the bytes.
CHANGED: Word = (-1, 0, 0, "", b"")


class Aligner:
    """Numbers words and aligns each once."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.lengths = [list(map(len, side.data)) for side in (a, b)]
        self.numbers: dict[str, int] = {}
        self.words: list[Word] = []

    def number(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The numbers of each text's words, in order."""
        cut = [CUT.split(text) if text else [] for text in texts]
        new = list(set().union(*cut) - self.numbers.keys())
        of_a, of_b = self.a.data.__getitem__, self.b.data.__getitem__
        for word, a, b in zip(new, self.a.encode(new), self.b.encode(new), strict=True):
            same = b"".join(map(of_a, a)) == b" " + word.encode() == b"".join(map(of_b, b))
            self.numbers[word] = len(self.words)
            self.words.append(align_word(a, b, *self.lengths) if same else CHANGED)
        for words in cut:
            yield np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words))

    def forget(self) -> None:
        """Give up the newest words where there are too many; frequent ones tend to come early."""
        del self.words[REMEMBERED:]
        while len(self.numbers) > REMEMBERED:
            self.numbers.popitem()


@lru_cache(maxsize=1)
def worker_aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """The aligner that a Python worker keeps from task to task."""
    return Aligner(ByteLevelTokens(byte_level_path), PieceTokens(piece_path))


BLOCK = "array<struct<pair: long, docs: int>>"
COLUMNS = f"n_a long, n_b long, n_groups long, n_links long, groups string, block long, words binary, pairs {BLOCK}, word_links binary, word_sizes binary"


def _taken(at: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of the stretches ``at``, one after another."""
    sizes = sizes[at]
    return np.repeat(starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def block_rows(number: int, doc_ids: list, docs: list[np.ndarray], known: list[Word]) -> Iterator[tuple]:
    """A row for each document; the first also has the links of the block's words and the documents with each pair."""
    distinct, flat = np.unique(np.concatenate(docs), return_inverse=True)
    docs = np.split(flat.astype("<i4"), np.cumsum([len(words) for words in docs])[:-1])
    found = [known[word] for word in distinct.tolist()]
    counts = np.array([(a, b, groups, len(pairs) // 8) for a, b, groups, _, pairs in found], np.int64).reshape(-1, 4)
    docs = [words[:0] if (counts[words, 0] < 0).any() else words for words in docs]
    texts, sizes = [word[3] for word in found], counts[:, 3]
    starts = np.cumsum(sizes) - sizes
    pairs, places = np.unique(np.frombuffer(b"".join([word[4] for word in found]), np.int64), return_inverse=True)
    holders = np.zeros(len(pairs), np.int32)
    for words in docs:
        holders[places[_taken(words, starts, sizes)]] += 1
    block = ([{"pair": p, "docs": n} for p, n in zip(pairs.tolist(), holders.tolist())], places.astype("<i4").tobytes(), sizes.astype("<i4").tobytes())
    for doc_id, words in zip(doc_ids, docs, strict=True):
        yield doc_id, *counts[words].sum(0).tolist(), ";".join(map(texts.__getitem__, words.tolist())), number, words.tobytes(), *block
        block = (None, None, None)


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Every document's tokens in a :class:`ByteLevelTokens` and a :class:`PieceTokens` vocabulary, grouped.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in order. The other columns serve :func:`count_links`. A text that
    is null or empty, or of which a tokenizer changes a byte, has no tokens. Repeated rows each give a row and count as
    documents of their own; an empty table gives an empty one. A very long text is held by one task, about thirty times
    over.
    """
    schema = StructType([docs.schema["doc_id"]] + StructType.fromDDL(COLUMNS).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        aligner = worker_aligner(byte_level_path, piece_path)
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, found, size = [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            rows = block_rows(next(numbers), ids, found, aligner.words)
            while some := list(islice(rows, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), arrow)], schema=arrow)

        for batch in slices(batches):
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            numbered = list(aligner.number(texts))
            ids, found, size = ids + doc_ids, found + numbered, size + sum(map(len, numbered))
            if size >= BLOCK_WORDS:
                yield from block()
                aligner.forget()
                ids, found, size = [], [], 0
        if ids:
            yield from block()
            aligner.forget()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the documents ``docs`` that link it, and whether no other pair of its first id has more (``best``)."""
    totals = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("docs").alias("docs"))
    first = F.shiftright("pair", 32)
    most = totals.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    return totals.join(most, first == most["first"]).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def count_links(aligned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep``, ``n_best`` and ``count_sum`` of each document, from a written table of :func:`align`.

    The count of a link is the number of documents that link its two ids. ``count_sum`` adds it up over the document's
    links, and ``n_best`` counts the links that have the highest count of their first id, ties included.
    """
    asked = aligned.select("block", F.posexplode("pairs").alias("place", "asked")).select("block", "place", F.col("asked.pair").alias("pair"))
    answers = asked.join(pair_counts(aligned), "pair").select("block", "place", "docs", "best")
    kept = ["doc_id", *keep]
    schema = StructType([aligned.schema[name] for name in kept]).add("n_best", "long").add("count_sum", "long")
    arrow = to_arrow_schema(schema)

    def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The sums of the stretches of ``values`` that end at ``ends`` and follow each other."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])

    def add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        numbers = lambda name: np.frombuffer(b"".join(docs[name].drop_null().to_pylist()), "<i4")
        places, ends = numbers("word_links"), np.cumsum(numbers("word_sizes"))
        words, doc_ends = numbers("words"), np.cumsum(pc.binary_length(docs["words"]).to_numpy()) // 4
        order = np.argsort(pairs["place"].to_numpy())
        added = [sums(sums(pairs[name].cast(pa.int64()).to_numpy()[order][places], ends)[words], doc_ends) for name in ("best", "docs")]
        return pa.Table.from_arrays([*docs.select(kept).columns, *added], schema=arrow)

    columns = aligned.select(*kept, F.col("block").alias("in_block"), "words", "word_links", "word_sizes")
    return columns.groupBy("in_block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
