"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tablelens.llm.batches import map_column
from tablelens.llm.components import connected_components
from tablelens.llm.storage import saved

SEED = 42
BITS = 64
#: Shingles whose bits are counted at once.
COUNTED = 1 << 15
#: Members of an index node, and pairs of nodes compared at once.
FANOUT = 8
COMPARED = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are the runs between ASCII white space, with A-Z in lower case. A bit
    is set where over half of the shingles' hashes have it; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, BITS // 8)
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED):
        set_in += np.unpackbits(hashes[start : start + COUNTED], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``fingerprint`` (bigint) of every row."""

    def convert(texts: list) -> tuple:
        return ([fingerprint(text, shingle_words) for text in texts],)

    return map_column(docs, text_column, lambda: convert, "fingerprint long", [id_column])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray order, in which neighbours differ in one bit."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """Buckets of fingerprints in Gray order, under nodes that hold what their members share.

    A node covers up to ``FANOUT`` neighbours of one bucket. It keeps the bits
    on which all of them agree (``mask``) and their values (``pattern``). Two
    nodes whose shared bits already differ in more than the allowed number of
    places can have no similar members, so both groups are passed over whole.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        """Both in order of bucket, then Gray rank."""
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        self.levels = [(codes, np.full(len(codes), full), np.arange(len(codes)), np.ones(len(codes), np.int64))]
        self.leaf_buckets = buckets
        while True:
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            if len(starts) == len(buckets):
                break
            place = np.arange(len(buckets)) - np.repeat(starts, np.diff(np.r_[starts, len(buckets)]))
            first = np.flatnonzero(place % FANOUT == 0)
            pattern, mask = self.levels[-1][:2]
            agree = np.bitwise_and.reduceat(mask, first)
            ones = np.bitwise_and.reduceat(pattern | ~mask, first)
            zeros = np.bitwise_and.reduceat(~pattern | ~mask, first)
            mask = agree & (ones | zeros)
            self.levels.append((ones & mask, mask, first, np.diff(np.r_[first, len(buckets)])))
            buckets = buckets[first]

    def links(self, distance: int) -> np.ndarray:
        """For each fingerprint the first one that it reaches within its bucket by steps of at most ``distance`` bits."""
        self.label = np.arange(len(self.leaf_buckets))
        top = np.arange(len(self.levels[-1][0]))
        self._compare(len(self.levels) - 1, top, top, distance)
        return self.label

    def _compare(self, level: int, left: np.ndarray, right: np.ndarray, distance: int) -> None:
        pattern, mask, first, size = self.levels[level]
        for start in range(0, len(left), COMPARED):
            a, b = left[start : start + COMPARED], right[start : start + COMPARED]
            differing = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b])
            near = differing <= distance
            a, b = a[near], b[near]
            if level == 0:
                self._unite(a, b)
                continue
            wide = np.arange(FANOUT)
            i, j = np.broadcast_arrays(wide[None, :, None], wide[None, None, :])
            within = (i < size[a][:, None, None]) & (j < size[b][:, None, None])
            within &= (a != b)[:, None, None] | (i <= j if level > 1 else i < j)
            pair, i, j = np.nonzero(within)
            if len(pair):
                self._compare(level - 1, first[a[pair]] + i, first[b[pair]] + j, distance)

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            a, b = a[apart], b[apart]
            if len(a):
                np.minimum.at(label, high[apart], low[apart])
                while (further := label[label]).tobytes() != label.tobytes():
                    label[:] = further


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links that join all rows whose fingerprints are within ``distance`` bits.

    ``codes`` has ``fingerprint`` (distinct) and ``first_id``. The bits are cut into ``distance + 2`` blocks: of
    two fingerprints that differ in no more than ``distance`` bits, at least two blocks are equal. So each
    fingerprint goes to one bucket for each pair of blocks, and buckets are indexed apart from each other. A bucket
    returns at most one link for each member, never its pairs.
    """
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    signed = [(m1 | m2) - (1 << BITS) * ((m1 | m2) >> (BITS - 1)) for m1, m2 in combinations(masks, 2)]
    code = F.col("fingerprint")
    buckets = F.array(*[F.struct(F.lit(i).alias("blocks"), code.bitwiseAND(F.lit(mask)).alias("shared")) for i, mask in enumerate(signed)])
    spread = (
        codes.select("fingerprint", "first_id", F.explode(buckets).alias("bucket"))
        .select(F.xxhash64("bucket").alias("bucket"), "fingerprint", "first_id")
    )
    spread = spread.repartition("bucket").sortWithinPartitions("bucket")

    def linked(batches):
        for table in _whole_buckets(batches):
            bucket, signed_codes, ids = (table.column(i).to_numpy() for i in range(3))
            code = signed_codes.view(np.uint64)
            order = np.lexsort((gray_rank(code), bucket))
            label = GrayIndex(bucket[order], code[order]).links(distance)
            own = np.arange(len(label))
            more = label != own
            ids = ids[order]
            yield pa.RecordBatch.from_arrays([pa.array(ids[more]), pa.array(ids[label[more]])], names=["a", "b"])

    return spread.mapInArrow(linked, "a long, b long")


def _whole_buckets(batches):
    """Tables of the sorted rows, none of which ends inside a bucket."""
    held: list = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column(0).to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut or held and held[-1].column(0)[-1].as_py() != bucket[0]:
            ready = [*held, batch.slice(0, cut)]
            held = [batch.slice(cut)]
            yield pa.Table.from_batches(ready).combine_chunks()
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates.

    Returns ``id_column``, ``fingerprint`` (bigint) and ``component_id``: the
    smallest id that can be reached over fingerprints at most ``distance`` bits
    apart. Documents without words share the fingerprint zero. Every row gives a
    row, also where ids repeat; ids must not be null; other columns are not read.
    """
    prints = saved(fingerprints(docs, shingle_words, id_column, text_column).toDF("id", "fingerprint"))
    codes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(near_links(codes, distance))
    classes = codes.join(groups, codes["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
