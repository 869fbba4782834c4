"""Byte-level BPE encoding and decoding through a SentencePiece model.

A rank file (one base64 token and its rank per line) already says all that a
SentencePiece BPE model needs: its pieces and their merge priorities. The model
is written straight from it, with every byte mapped to one printable character,
scores of minus the rank and no text normalisation. It then merges exactly as
the rank file demands, so no tokenizer is trained.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tablelens.llm.batches import map_column

#: Splits text into the stretches that are encoded one by one. White space is
#: the Unicode property, which leaves out the separators 0x1C to 0x1F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space with white space on one side. Any other space opens the stretch that follows it,
#: so a text without these can be cut at its spaces before the pattern is applied.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)|[^\S ] |\A ")
#: Distinct words whose ids one Python worker remembers, and the longest such word.
REMEMBERED = 250_000
REMEMBERED_CHARS = 64


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in rank order. Ranks must run from 0 without a gap."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks have gaps or repeats")
    return tokens


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message: a varint, a 32-bit float or bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model of ``tokens``; piece ``i + 1`` is token ``i``."""
    to_text = dict(enumerate(byte_characters()))
    unknown, normal, bpe = 2, 1, 2
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)]
    for rank, token in enumerate(tokens):
        mapped = token.decode("latin-1").translate(to_text).encode()
        pieces.append(_field(1, mapped) + _field(2, float(-rank)) + _field(3, normal))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, identity)


class Encoder:
    """Text to token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], model: bytes):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
        self.to_text = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}

    def merge(self, stretches: list[str]) -> Iterator[bytes]:
        """The packed ids of each stretch; one that is a token of its own needs no merging."""
        data = [stretch.encode() for stretch in stretches]
        mapped = [d.decode("latin-1").translate(self.to_text) for d in data if d not in self.whole]
        merged = iter(self.processor.encode(mapped, out_type=int, num_threads=1) if mapped else [])
        for d in data:
            if d in self.whole:
                yield self.whole[d]
            else:
                pieces = next(merged)
                yield struct.pack(f"<{len(pieces)}I", *[piece - 1 for piece in pieces])

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """The packed ids of words that follow a space."""
        order = list(words)
        stretches = self.split(" " + " ".join(order))
        ids: list[list[bytes]] = []
        for stretch, packed in zip(stretches, self.merge(stretches), strict=True):
            if stretch[0] == " ":
                ids.append([])
            ids[-1].append(packed)
        new = dict(zip(order, map(b"".join, ids), strict=True))
        if len(self.known) < REMEMBERED:
            self.known.update((word, packed) for word, packed in new.items() if len(word) <= REMEMBERED_CHARS)
        return new

    def __call__(self, text: str) -> bytes:
        if LOOSE_SPACE.search(text):
            return b"".join(self.merge(self.split(text)))
        first, *words = text.split(" ")
        packed = list(map(self.known.get, words))
        if None in packed:
            new = self.learn({word for word, ids in zip(words, packed, strict=True) if ids is None})
            packed = [new[word] if ids is None else ids for word, ids in zip(words, packed, strict=True)]
        return b"".join([*self.merge(self.split(first)), *packed])


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids.

    Returns ``id_column``, ``n_tokens`` and ``token_ids``: the ids packed as
    little-endian unsigned 32-bit integers. No special tokens are added or
    recognised. A null or empty text has no tokens; repeated rows each give a
    row; other columns are not read.
    """
    tokens = read_ranks(ranks_path)
    model = sentencepiece_model(tokens)

    def make():
        encoder = Encoder(tokens, model)

        def convert(texts: list) -> tuple:
            packed = [encoder(text or "") for text in texts]
            return [len(ids) // 4 for ids in packed], packed

        return convert

    return map_column(docs, text_column, make, "n_tokens long, token_ids binary", [id_column])


def decode(encoded: DataFrame, ranks_path: str, keep: tuple[str, ...] = ("doc_id", "n_tokens", "token_ids")) -> DataFrame:
    """``keep`` and ``decoded``: the UTF-8 bytes that ``token_ids`` stand for."""
    tokens = read_ranks(ranks_path)

    def convert(packed: list) -> tuple:
        return ([b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed],)

    return map_column(encoded, "token_ids", lambda: convert, "decoded binary", keep)
