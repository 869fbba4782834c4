"""Removal of long passages of whole lines that occur in several places of a corpus.

Every ``WORDS`` consecutive words of a text stand in a run of lines. A repeated
passage with as many words is made of such runs, and each of them repeats too.
So the runs are matched by hash, neighbouring matches with the same origin are
joined, and what is joined is compared with its origin before it goes.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A passage is removed if it has at least so many words, which is over fifty.
WORDS = 51
WORD = r"[^\x20\x09-\x0D]+"
#: Lines of a text are numbered below this, so that a document and a line fit in one number.
LINES = 1 << 32


def _part(lines: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(lines, start + 1, end - start), "\n")


def _place(start: Column) -> Column:
    """A number that orders lines by document, then by their place in it."""
    return (F.col("doc_id").cast("decimal(20,0)") * F.lit(LINES).cast("decimal(11,0)") + start).cast("decimal(38,0)")


def line_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (lines from 0, end excluded) and ``hash`` of the lines around every ``WORDS`` words."""
    lines = docs.select("doc_id", F.split("text", "\n", -1).alias("lines"))
    owners = F.flatten(F.transform("lines", lambda line, at: F.array_repeat(at.cast("long"), F.regexp_count(line, F.lit(WORD)))))
    words = lines.select("doc_id", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"), owners.alias("owners"))
    n = F.greatest(F.size("owners") - (WORDS - 1), F.lit(0))
    around = F.array_distinct(F.zip_with(F.slice("owners", 1, n), F.slice("owners", WORDS, n), lambda first, last: first * LINES + last))
    runs = words.select("doc_id", "hashes", around.alias("runs"))

    def run(packed: Column) -> Column:
        start, end = F.shiftright(packed, 32).cast("int"), (packed % LINES + 1).cast("int")
        return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(F.slice("hashes", start + 1, end - start)).alias("hash"))

    return runs.select("doc_id", F.inline(F.transform("runs", run)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``owner`` and ``repeats``: for each document, its passages that seem to stand in an earlier place, and the text there.

    ``repeats`` has ``start``, ``end`` and ``passage``, in order. A place that overlaps the first one is no repeat of it.
    Runs are matched by hash alone; whoever removes a passage compares its text with ``passage``.
    """
    runs = line_runs(docs)
    first = runs.groupBy("hash").agg(F.count("*").alias("places"), F.min(_place(F.col("start"))).alias("first")).filter("places > 1")
    again = runs.join(first.select("hash", "first"), "hash").filter(_place(F.col("start")) >= F.col("first") + F.when(
        F.col("first") >= _place(F.lit(0)), F.col("end") - F.col("start")
    ).otherwise(0))
    matches = again.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", (F.col("first") - F.col("start")).cast("decimal(38,0)").alias("shift")))).alias("matches")
    )
    # Starts and ends both rise along the matches, so joined ones begin and end where the next is apart.
    apart = lambda a, b: (a["shift"] != b["shift"]) | (b["start"] > a["end"])
    at = lambda i: F.get("matches", i)
    begins = F.filter("matches", lambda match, i: (i == 0) | apart(at(i - 1), match))
    ends = F.filter("matches", lambda match, i: (i == F.size("matches") - 1) | apart(match, at(i + 1)))
    joined = F.zip_with(begins, ends, lambda begin, end: F.struct(begin["start"].alias("start"), end["end"].alias("end"), begin["shift"].alias("shift")))
    joined = matches.select(F.col("doc_id").alias("owner"), F.inline(joined))
    first = (F.col("shift") + F.col("start")).cast("decimal(38,0)")
    joined = joined.select("owner", "start", "end", first.alias("first"), F.pmod(first, F.lit(LINES).cast("decimal(38,0)")).cast("int").alias("line"))
    joined = joined.select("owner", "start", "end", "line", F.expr(f"(first - line) div {LINES}").alias("origin"))
    passage = _part(F.split("text", "\n", -1), F.col("line"), F.col("line") + F.col("end") - F.col("start"))
    return docs.select("doc_id", "text").join(joined, F.col("doc_id") == F.col("origin")).select(
        "owner", F.struct("start", "end", passage.alias("passage")).alias("repeat")
    ).groupBy("owner").agg(F.array_sort(F.collect_set("repeat")).alias("repeats"))


def drop_repeated_chunks(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` without the passages of over fifty words, in whole lines, that an earlier place of the corpus already has.

    The first place, by ``doc_id`` and then by line, keeps its text. All rows and columns stay; a text of
    which everything is repeated becomes empty, and a null stays null. Rows that share a ``doc_id`` and a
    text count as one document. ``removed`` names a new column for the number of lines taken out.
    """
    found = repeated_passages(docs)
    repeats = found["repeats"]
    lines = F.split(docs["text"], "\n", -1)
    same = F.filter(repeats, lambda r: _part(lines, r["start"], r["end"]) == r["passage"])
    begin = F.concat(F.array(F.lit(0)), F.transform(same, lambda r: r["end"]))
    end = F.concat(F.transform(same, lambda r: r["start"]), F.array(F.size(lines)))
    left = F.flatten(F.zip_with(begin, end, lambda b, e: F.slice(lines, b + 1, F.greatest(e - b, F.lit(0)))))
    text = F.when(repeats.isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    taken = F.when(repeats.isNull(), 0).otherwise(F.size(lines) - F.size(left)).cast("long")
    columns = [text.alias("text") if name == "text" else docs[f"`{name}`"] for name in docs.columns]
    return docs.join(found, docs["doc_id"] == found["owner"], "left").select(
        *columns, *([taken.alias(removed)] if removed else [])
    )
