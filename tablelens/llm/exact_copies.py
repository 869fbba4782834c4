"""Exact copies of texts, found through a minimal perfect hash of the texts known already.

The index of a history has one row for each bucket of digests. A row holds a
minimal perfect hash, which gives every digest of the bucket a slot of its own,
and the slots: the whole digest, the document that stays, and how many have the
text. The hash gives strangers a slot too, so a lookup compares all bytes of the
digest before it believes the slot. Texts that the history lacks are then
grouped among themselves in the same way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.llm.storage import saved

#: White space, which does not count when texts are compared.
SPACE = r"[\x20\x09-\x0D]+"
#: Distinct digests for each bucket of a large index.
BUCKET = 65_536
#: An odd number that spreads the bits of a product.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` of the whole text and the ``digest`` (SHA-256) of its characters but for white space."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, SPACE, "")
    return docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), F.unhex(F.sha2(bare, 256)).alias("digest"))


def _words(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of four numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (words[:, level % 4] + np.uint64(level) * words[:, (level + 1) % 4]) * SPREAD
    return ((mixed >> np.uint64(17)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[bytes]:
    """The levels of a minimal perfect hash over distinct digests.

    On each level the digests left are spread over about twice as many bits. Those that fall on a bit alone set it,
    and the others go on to the next level.
    """
    levels = []
    while len(words):
        size = 8 * (len(words) // 4 + 1)
        at = _places(words, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        words = words[~alone[at]]
    return levels


def slots(words: np.ndarray, levels: list[bytes]) -> np.ndarray:
    """The slot of each digest, from 0: the set bits before its own. Digests that set no bit get -1, some strangers any slot."""
    found, left, before = np.full(len(words), -1), np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        at = _places(words[left], level, len(alone))
        hit = alone[at]
        found[left[hit]] = before + np.cumsum(alone)[at[hit]] - 1
        before, left = before + int(alone.sum()), left[~hit]
    return found


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def build_index(history: DataFrame) -> DataFrame:
    """The index of the distinct texts in ``history``, a table made by :func:`digests`.

    Of equal texts, the document with the longest original stays, then the one with the smallest ``doc_id``. An empty
    history gives an empty index. Equal digests are combined before they are shuffled, so many copies do no harm.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id"))
    groups = saved(history.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    buckets = max(int(history.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(groups.count() / BUCKET))
    doc_id = history.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"buckets int, bucket int, levels array<binary>, digests binary, keep_ids array<{doc_id}>, copies array<long>")
    arrow = to_arrow_schema(schema)

    def fill(bucket: pa.Table) -> pa.Table:
        words = _words(bucket["digest"])
        levels = perfect_hash(words)
        order = np.argsort(slots(words, levels))
        row = [buckets, bucket["bucket"][0].as_py(), levels, words[order].tobytes(), *(bucket[name].take(order).to_pylist() for name in ("keep_id", "copies"))]
        return pa.Table.from_arrays([pa.array([value], field.type) for value, field in zip(row, arrow, strict=True)], schema=arrow)

    return groups.select("*", _bucket(buckets)).groupBy("bucket").applyInArrow(fill, schema)


def look_up(asked: DataFrame, index: DataFrame) -> DataFrame:
    """``asked``, a table made by :func:`digests`, with ``keep_id`` and ``copies`` of its text in the index, or nulls.

    A bucket that very many rows ask for, such as one text with a third of all rows, is copied to several tasks.
    """
    first = index.select("buckets").first()
    buckets = first["buckets"] if first else 1
    asked = asked.select("*", _bucket(buckets))
    load = asked.groupBy("bucket").count()
    mean = load.agg(F.avg("count")).first()[0] or 1.0
    shares = load.select("bucket", F.ceil(F.col("count") / mean).cast("int").alias("shares"))
    dealt = asked.join(shares, "bucket").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")).drop("shares")
    copied = index.drop("buckets").join(shares, "bucket").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    schema = StructType([asked.schema[name] for name in ("doc_id", "n_chars", "digest")]).add("keep_id", asked.schema["doc_id"].dataType).add("copies", "long")
    arrow = to_arrow_schema(schema)

    def answer(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, none = rows.select(arrow.names[:3]), [pa.nulls(rows.num_rows, field.type) for field in list(arrow)[3:]]
        if rows.num_rows and known.num_rows:
            words, bucket = _words(rows["digest"]), known.slice(0, 1).to_pylist()[0]
            at, held = slots(words, bucket["levels"]), np.frombuffer(bucket["digests"], "<u8").reshape(-1, 4)
            same = (at >= 0) & (held[at] == words).all(axis=1)
            place = pa.array(at, mask=~same)
            none = [pa.array(bucket[name], field.type).take(place) for name, field in zip(("keep_ids", "copies"), list(arrow)[3:], strict=True)]
        return pa.Table.from_arrays([*rows.columns, *none], schema=arrow)

    return dealt.groupBy("bucket", "share").cogroup(copied.groupBy("bucket", "share")).applyInArrow(answer, schema)


def find_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Every document with the one that stays of its text: ``doc_id``, ``n_chars``, ``digest``, ``keep_id``, ``copies``.

    ``index`` is the history's, from :func:`build_index`. Texts that it lacks are grouped among themselves, and then
    ``copies`` counts ``docs`` alone. A null text counts as empty; texts of white space only equal it. Each repeated
    row gives a row, and rows with one ``doc_id`` all stay or all go. An empty table gives an empty one. Texts may be of
    any length: only their digests leave the first task. Other columns are ignored.
    """
    found = saved(look_up(saved(digests(docs)), index))
    strangers = found.filter(F.col("keep_id").isNull()).select("doc_id", "n_chars", "digest")
    return found.filter(F.col("keep_id").isNotNull()).unionByName(look_up(strangers, build_index(strangers)))


def drop_copies(docs: DataFrame, index: DataFrame) -> DataFrame:
    """The documents whose text the history lacks, one for each text, with all their columns."""
    strangers = look_up(digests(docs), index).filter(F.col("keep_id").isNull()).select("doc_id", "n_chars", "digest")
    strangers = saved(strangers)
    stay = look_up(strangers, build_index(strangers)).filter(F.col("keep_id") == F.col("doc_id")).select(F.col("doc_id").alias("stay_id"))
    return docs.join(stay, docs["doc_id"] == stay["stay_id"], "left_semi")
