"""Removal of long byte strings that occur earlier in a corpus.

Every string of ``LENGTH`` bytes is assigned to an anchor: the part of ``GRAM``
bytes in it with the smallest hash. Equal strings have equal anchors in equal
places, so only stretches around an anchor that occurs more than once can
repeat. Those stretches alone are brought together, anchor by anchor, and
suffix sorted; equal strings are then neighbours that share ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tablelens.llm.batches import map_column, slices
from tablelens.llm.storage import saved
from tablelens.llm.suffix_array import suffix_order

LENGTH, GRAM = 100, 32
WINDOW = LENGTH - GRAM + 1
#: Strings whose anchors are found at once; an anchor's place within them fits in 20 bits.
SCANNED = 1 << 19
#: An anchor's strings are held as one number: their first start, the anchor's distance from it and their count.
PACK = 128
#: Of the bytes beside an anchor in a string, at least so many are on one side of it.
SIDE = (LENGTH - GRAM) // 2
#: Anchors with more places than this are split into their single strings.
HOT = 50_000
#: Tasks that the places of one anchor can be dealt to.
DEALS = 256
PLACE = ["key", "doc_id", "span"]
#: Bytes that are suffix sorted together.
BLOCK = 4_000_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every ``GRAM`` bytes (a power of two), from those of its halves."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    width = 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width) + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(30))


def anchors(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the anchors of ``text``, and their strings as packed numbers."""
    for begin in range(0, len(text) - LENGTH + 1, SCANNED):
        hashes = gram_hashes(np.frombuffer(text, np.uint8, min(SCANNED + LENGTH - 1, len(text) - begin), begin))
        place = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes & np.uint64(0xFFFFFFFFFFF00000)) | place
        width = 1
        while 2 * width <= WINDOW:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (WINDOW - width)], least[WINDOW - width :])
        chosen = least & np.uint64(0xFFFFF)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        yield hashes[chosen[first]].view(np.int64), ((begin + first) * PACK + chosen[first].astype(np.int64) - first) * PACK + np.diff(np.r_[first, len(chosen)])


def _anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [
            (keys, np.full(len(keys), owner), spans)
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for keys, spans in anchors(text or b"")
        ]
        if found:
            columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "doc_id", "span"])


def _dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with a column ``deal``: 0 for the first two of each key in a batch, more for those after them.

    The first two show that a key repeats, so the others need not meet them and can go to other tasks.
    """
    for batch in batches:
        keys, owners = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        order = np.argsort(keys, kind="stable")
        third = np.flatnonzero(keys[order[2:]] == keys[order[:-2]]) + 2
        deal = np.zeros(len(keys), np.int64)
        deal[order[third]] = 1 + owners[order[third]] % DEALS
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(deal)], names=["key", "doc_id", "span", "deal"])


def _repeated_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by key, whose key is known to repeat, or is that of the row before or after."""
    held, before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        keys = table.column(0).to_numpy()
        same = keys[1:] == keys[:-1]
        twice = np.r_[before is not None and keys[0] == before, same] | np.r_[same, False] | (table.column(3).to_numpy() > 0)
        yield table.slice(0, len(keys) - 1).filter(pa.array(twice[:-1])).select(PLACE)
        before = int(keys[-2]) if len(keys) > 1 else before
        held = table.slice(len(keys) - 1)
    if held is not None:
        key, _, _, deal = held.to_pylist()[0].values()
        yield held.slice(0, before == key or deal > 0).select(PLACE)


def _repeated(rows: DataFrame) -> DataFrame:
    """The dealt anchor rows whose key occurs more than once."""
    return rows.repartition("key", "deal").sortWithinPartitions("key").mapInArrow(_repeated_rows, "key long, doc_id long, span long")


def _stretches(rows: list) -> tuple:
    """For each document its anchors' keys, first starts, distances and bytes; hot anchors give each string apart.

    Of equal bytes in several places of ``rows`` only the first place gives them. The others are known to repeat
    and give their length instead of a distance, under a key that spreads them.
    """
    first: dict[bytes, tuple[int, int]] = {}
    found: list[list[tuple[int, int, int, bytes]]] = []
    for row in rows:
        own: list[tuple[int, int, int, bytes]] = []
        for place in row["places"]:
            start, strings = divmod(place["span"], PACK)
            start, distance = divmod(start, PACK)
            if place["hot"]:
                for at in range(start, start + strings):
                    string = row["text"][at : at + LENGTH]
                    own.append((xxh3_64_intdigest(string) - (1 << 63), at, 0, string))
            else:
                own.append((place["key"], start, distance, row["text"][start : start + strings + LENGTH - 1]))
        for _, start, _, part in own:
            place = row["doc_id"], start
            if first.setdefault(part, place) > place:
                first[part] = place
        found.append(own)
    columns: tuple[list, ...] = ([], [], [], [])
    for row, own in zip(rows, found, strict=True):
        owner = row["doc_id"]
        own = [each if first[each[3]] == (owner, each[1]) else (owner, each[1], len(each[3]), None) for each in own]
        for column, values in zip(columns, zip(*own, strict=True), strict=True):
            column.append(values)
    return columns


def repeats_in_block(parts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Runs of strings that an earlier one equals, as the part, its first start and the end of the last string."""
    text = b"\xff".join(parts)  # no UTF-8 text has this byte, so no string crosses it
    sizes = np.array([len(part) for part in parts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    opens = np.zeros(len(text) + 1, np.int64)
    opens[begins] += 1
    opens[begins + sizes - LENGTH + 1] -= 1
    order = np.array(suffix_order(text, LENGTH))
    order = order[np.cumsum(opens)[order] > 0]
    # Neighbours can only share a string if they begin and end with the same hashes; those are compared.
    hashes = gram_hashes(np.frombuffer(text, np.uint8))
    shared = hashes[order[1:]] == hashes[order[:-1]]
    shared &= hashes[order[1:] + LENGTH - GRAM] == hashes[order[:-1] + LENGTH - GRAM]
    likely = np.flatnonzero(shared)
    shared[likely] = [text[a : a + LENGTH] == text[b : b + LENGTH] for a, b in zip(order[likely].tolist(), order[likely + 1].tolist())]
    groups = np.flatnonzero(~np.r_[False, shared])
    repeated = np.ones(len(text) + 1, bool)
    repeated[np.minimum.reduceat(order, groups)] = False
    again = np.sort(order[repeated[order]])
    if len(again):
        part = np.searchsorted(begins, again, "right") - 1
        cut = np.r_[True, (np.diff(again) > 1) | (np.diff(part) > 0)]
        first, last = again[cut], again[np.r_[cut[1:], True]]
        yield from zip(part[cut].tolist(), (first - begins[part[cut]]).tolist(), (last - begins[part[cut]] + LENGTH).tolist())


def may_repeat(stretches: dict[bytes, tuple[int, int, int]]) -> Iterator[tuple[int, int, bytes]]:
    """The stretches around one anchor that could share a string: they agree for ``SIDE`` bytes to its left or right."""
    sides = []
    for part, (_, _, at) in stretches.items():
        left = part[at - SIDE : at + GRAM] if at >= SIDE else None
        right = part[at : at + GRAM + SIDE]
        sides.append(((0, left), (1, right if len(right) == GRAM + SIDE else None)))
    counts = Counter(side for pair in sides for side in pair if side[1] is not None)
    for (part, (owner, start, _)), pair in zip(stretches.items(), sides, strict=True):
        if max(counts[side] for side in pair) > 1:
            yield owner, start, part


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of bytes (doc_id, start, end) in stretches that come by key, then by place."""
    found: list[tuple[int, int, int]] = []
    block: list[tuple[int, int, bytes]] = []
    size = 0
    key, seen = None, {}

    def close_key() -> None:
        nonlocal size
        if len(seen) > 1:
            near = list(may_repeat(seen))
            block.extend(near)
            size += sum(len(part) for _, _, part in near)
        seen.clear()

    def close_block() -> None:
        nonlocal size
        if block:
            found.extend((block[i][0], block[i][1] + start, block[i][1] + end) for i, start, end in repeats_in_block([b[2] for b in block]))
        block.clear()
        size = 0

    def given() -> pa.RecordBatch:
        columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3
        found.clear()
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end"])

    for batch in batches:
        for own_key, owner, start, at, part in zip(*(column.to_pylist() for column in batch.columns)):
            if part is None:
                found.append((owner, start, start + at))
                continue
            if own_key != key:
                close_key()
                key = own_key
                if size > BLOCK:
                    close_block()
            if part in seen:
                if seen[part][:2] != (owner, start):  # else the same place in a repeated row
                    found.append((owner, start, start + len(part)))
            else:
                seen[part] = owner, start, at
        yield given()
    close_key()
    close_block()
    yield given()


def _cut(rows: list) -> tuple:
    """The joined spans to remove from each text, and the bytes that stay."""
    spans, kept = [], []
    for row in rows:
        text, joined = row["text"] or b"", []
        whole = [{"start": 0, "end": len(text)}] if row["copy"] and len(text) >= LENGTH else []
        for start, end in sorted((span["start"], span["end"]) for span in whole or row["spans"] or []):
            if joined and start <= joined[-1][1]:
                joined[-1] = joined[-1][0], max(end, joined[-1][1])
            else:
                joined.append((start, end))
        edges = [0, *(edge for span in joined for edge in span), len(text)]
        spans.append(joined)
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else text)
    return spans, kept


def drop_repeated_bytes(docs: DataFrame, hot: int = HOT) -> DataFrame:
    """Each document without the bytes of any string of ``LENGTH`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same one. Texts count as UTF-8
    bytes, strings never cross documents, and all are judged on the input. Returns ``doc_id``, ``n_bytes``,
    ``spans`` (the maximal removed runs as start and end) and ``kept`` (the bytes that stay). A null text is
    empty; other columns are not read. Repeated rows are one document and each give a row. Rows with one
    ``doc_id`` must have one text; a null id must not occur.

    Exact copies of a whole text are found by its SHA-256 and take no part in the search. An anchor with more
    than ``hot`` places is split into single strings, of which equal ones need no memory.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = saved(digests.join(firsts, "digest").filter("doc_id > first_id").select("doc_id").distinct())
    dealt = "key long, doc_id long, span long, deal long"
    rows = _repeated(texts.mapInArrow(lambda batches: _dealt(_anchor_rows(batches)), dealt))
    rows = saved(_repeated(rows.join(copies, "doc_id", "left_anti").select(PLACE).mapInArrow(_dealt, dealt)))
    crowded = rows.groupBy("key").count().filter(F.col("count") > hot).select(
        "key", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))).alias("deal"), F.lit(True).alias("hot")
    )
    places = rows.withColumn("deal", F.pmod("doc_id", F.lit(DEALS))).join(crowded, ["key", "deal"], "left").groupBy("doc_id").agg(
        F.collect_set(F.struct("key", "span", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("places")
    )
    texts = texts.repartition("doc_id")
    stretches = map_column(
        texts.join(places, "doc_id").select("doc_id", F.struct("doc_id", "text", "places").alias("row")), "row", lambda: _stretches,
        "keys array<long>, starts array<long>, distances array<long>, parts array<binary>",
    ).select("doc_id", F.inline(F.arrays_zip("keys", "starts", "distances", "parts")))
    stretches = stretches.select("keys", "doc_id", "starts", "distances", "parts").repartition("keys").sortWithinPartitions("keys", "doc_id", "starts")
    spans = stretches.mapInArrow(_compare, "doc_id long, start long, end long").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    marked = texts.join(spans, "doc_id", "left").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left")
    return map_column(
        marked.select("doc_id", F.octet_length(F.coalesce("text", F.lit(b""))).cast("long").alias("n_bytes"), F.struct("text", "spans", "copy").alias("row")),
        "row", lambda: _cut, "spans array<struct<start: long, end: long>>, kept binary", ["doc_id", "n_bytes"],
    )
