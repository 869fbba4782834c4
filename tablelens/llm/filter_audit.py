"""How filters of a corpus interact: what each removes, repeats or alone would catch, in every order.

Documents are judged once, by all filters, and counted by the set of filters
that they fail. There are no more such cells than sets, whatever the size of the
corpus, so a recursive query can try every order of the filters on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]+"

#: The bit of the fifth filter, which fails copies of earlier texts.
COPY = 16

#: Each level extends the orders by a filter that they lack, and says what it does to each cell. ``applied`` has the
#: bits of the filters so far, ``failed`` those that the documents of a cell fail.
ORDERS_SQL = """
WITH RECURSIVE steps (filter_order, step, letter, applied, failed, removed, redundant) AS (
  SELECT '', 0, '', 0, failed, false, false FROM {masks}
  UNION ALL
  SELECT filter_order || f.letter, step + 1, f.letter, applied | f.bit, failed,
         failed & f.bit != 0 AND failed & applied = 0, failed & f.bit != 0 AND failed & applied != 0
  FROM steps JOIN {filters} f ON applied & f.bit = 0
)
SELECT *, failed & applied = 0 AS kept FROM steps WHERE step > 0
"""


def judge(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``digest`` of the text, and ``failed``, the bits of the filters A to D that it fails.

    A: under 200 words. B: less than half of the words are distinct. C: capitals are over 2 in 100 characters. D: has
    one of ``#$%&*|``. Words lie between white space; a null text is empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    counts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.unhex(F.sha2(text, 256)).alias("digest"), F.length(text).alias("n"),
        F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), text.rlike("[#$%&*|]").alias("signs"),
    )
    fails: Sequence[Column] = (
        F.col("words") < 200, F.col("distinct") * 2 < F.col("words"), F.col("capitals").cast("long") * 100 > F.col("n").cast("long") * 2, F.col("signs"),
    )
    failed = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))
    return counts.select("doc_id", "source", "digest", failed.alias("failed"))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` and the documents of each such cell: ``documents``, ``good`` and ``toxic``.

    Filter E fails texts that a document with a smaller id has too. Equal texts fail the same other filters, so it is
    enough to know the first document of each text: all others are its copies. No text's copies meet in one task.
    """
    marks = labels.groupBy("doc_id").agg(*[F.max(F.col(name) == 1).cast("int").alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))])
    judged = judge(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = judged.groupBy("doc_id", "source", "digest", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    counts = lambda failed, sign: F.struct(
        failed.alias("failed"), (sign * F.col("n")).alias("documents"), (sign * F.col("n") * F.col("good")).alias("good"),
        (sign * F.col("n") * F.col("toxic")).alias("toxic"))
    copy = F.col("failed").bitwiseOR(COPY)
    firsts = rows.groupBy("digest").agg(F.min_by(F.struct("source", "failed", "good", "toxic", "n"), "doc_id").alias("first")).select("first.*")
    moved = firsts.select("source", F.inline(F.array(counts(F.col("failed"), 1), counts(copy, -1))))
    both = rows.select("source", counts(copy, 1).alias("cell")).select("source", "cell.*").unionByName(moved)
    cells = both.groupBy(F.col("source").alias("part"), "failed").agg(*[F.sum(name).alias(name) for name in ("documents", "good", "toxic")])
    return cells.filter("documents > 0")


def audit(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step in it, from :func:`failure_cells`.

    ``kept`` are left after the step and ``removed`` go in it; ``redundant`` fail its filter but went before, and
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are those of the removed with such a label.
    ``shapley`` adds up what the step's filter removes over all orders. Without cells there are no rows.
    """
    spark, n = cells.sparkSession, len(letters)
    numbers = lambda end: spark.range(0, end, 1, 1).select(F.col("id").cast("int").alias("id"))
    filters = numbers(n).select(F.substring(F.lit(letters), F.col("id") + 1, F.lit(1)).alias("letter"), F.expr("1 << id").alias("bit"))
    # As many rows as there are orders and sets of filters, whatever the corpus.
    steps = saved(spark.sql(ORDERS_SQL, masks=numbers(1 << n).withColumnRenamed("id", "failed"), filters=filters))
    total = lambda when, count="documents": F.sum(F.when(when, F.col(count)).otherwise(0)).cast("long")
    alone = (F.col("redundant") | F.col("removed")) & (F.bit_count("failed") == 1)
    prefixes = cells.repartition("part").join(F.broadcast(steps), "failed").groupBy("part", F.col("filter_order").alias("prefix"), "step", "letter").agg(
        total(F.col("kept")).alias("kept"), total(F.col("removed")).alias("removed"), total(F.col("redundant")).alias("redundant"),
        total(alone).alias("unique_fails"), total(F.col("removed"), "good").alias("good_lost"), total(F.col("removed"), "toxic").alias("toxic_lost"))
    orders = steps.filter((F.col("step") == n) & (F.col("failed") == 0)).select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("length"))
    rows = prefixes.join(F.broadcast(orders.select("filter_order", F.expr("left(filter_order, length)").alias("prefix"))), "prefix")
    return rows.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))
