"""Benchmark passages inside documents, found by a prefix-filtered join of word sets.

Benchmark items are cut into windows of consecutive words. A document can only
hold a whole window if it holds the window's rarest word, so that one word is
the window's prefix and the only one that is looked up. Where it occurs, its
place in the window says where the window would begin; what would stick out of
the document is passed over, and the rest is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import keep_rows, map_column

#: Lower-cases A-Z and blanks every other ASCII character but digits; bytes from 0x80 on belong to words.
TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)
#: Characters of benchmark text that are held in memory at once.
BLOCK_CHARS = 32_000_000
SPANS = "array<struct<start: int, end: int>>"
COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


class Windows:
    """The windows of a block of items, under the rarest word of each."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int, frequency: Counter):
        self.items: dict[tuple, list[str]] = defaultdict(list)
        for item, words in items:
            for window in set(zip(*(words[i:] for i in range(min(size, len(words)))))):
                self.items[window].append(item)
        prefixes: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for window in self.items:
            at = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
            prefixes[window[at]].add((at, len(window)))
        self.prefixes = {word: sorted(places) for word, places in prefixes.items()}

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """Start, end and items of every window that occurs in ``words``."""
        if self.prefixes.keys().isdisjoint(words):
            return
        for at, word in enumerate(words):
            for before, size in self.prefixes.get(word, ()):
                start = at - before
                if start >= 0 and start + size <= len(words):
                    found = self.items.get(tuple(words[start : start + size]))
                    if found:
                        yield start, start + size, found


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with a word, as (id, words), in blocks of bounded size; the last block may be empty."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := words_of(text):
            block.append((item or "", words))
            size += len(text)
        if size > block_chars:
            yield block
            block, size = [], 0
    yield block


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes]) -> Counter:
    """In how many documents each word of ``vocabulary`` occurs."""

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, COUNTS)

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(row.word): row.n for row in counted.toLocalIterator()})


def window_blocks(docs: DataFrame, benchmark: DataFrame, window_words: int, block_chars: int) -> Iterator[Windows]:
    for items in item_blocks(benchmark, block_chars):
        vocabulary = frozenset(word for _, words in items for word in words)
        yield Windows(items, window_words, word_frequencies(docs, vocabulary))


def runs(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``spans`` (runs of shared words as start and end, in order) and ``items``
    (the ids, as sorted strings, of items with a window in the document). An item shorter than a window is one
    window; items and documents that are null or have no words share nothing. The benchmark is taken in blocks
    of bounded size, each held against all documents. Repeated rows each give a row.
    """
    frame, blocks = docs.select("doc_id", "text"), 0
    for windows in window_blocks(docs, benchmark, window_words, block_chars):

        def convert(texts: list, windows=windows) -> tuple:
            words = [words_of(text) for text in texts]
            hits = [list(windows.find(each)) for each in words]
            spans = [[hit[:2] for hit in each] for each in hits]
            return map(len, words), map(runs, spans), [sorted({item for hit in each for item in hit[2]}) for each in hits]

        made = f"n_words_{blocks} long, spans_{blocks} {SPANS}, items_{blocks} array<string>"
        frame = map_column(frame.withColumn("read", F.col("text")), "read", lambda convert=convert: convert, made, frame.columns)
        blocks += 1
    joined = frame.select(
        "doc_id", F.col("n_words_0").alias("n_words"),
        F.array_sort(F.array_distinct(F.concat(*[f"items_{k}" for k in range(blocks)]))).alias("items"),
        F.concat(*[f"spans_{k}" for k in range(blocks)]).alias("all_spans"),
    )
    merge = lambda values: ([runs((span["start"], span["end"]) for span in spans) for spans in values],)
    return map_column(joined, "all_spans", lambda: merge, f"spans {SPANS}", ["doc_id", "n_words", "items"])


def keep_clean(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    for windows in window_blocks(docs, benchmark, window_words, block_chars):
        docs = keep_rows(
            docs, "text", lambda windows=windows: lambda texts: [next(windows.find(words_of(text)), None) is None for text in texts]
        )
    return docs
