"""From raw documents to training tokens, in five stages.

Each stage is ``(name, function)``; the function takes ``(spark, docs, data_dir)``
and returns the documents that it leaves, with the columns that they came with.
The last returns tokens. Between stages the documents are written as Parquet to
shared storage and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import benchmark_overlap, bpe_codec, line_chunks, line_labels, simhash
from tablelens.llm.queries import rank_file
from tablelens.sources.tables import job_dir, new_run_token, read_table, write_and_reload


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate lines."""
    return line_labels.keep_good(docs, line_labels.train(docs, read_table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages of over fifty words, in whole lines, that stand earlier; ``n_chars`` follows where there is one."""
    left = line_chunks.drop_repeated_chunks(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return benchmark_overlap.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    tokens = bpe_codec.decode(bpe_codec.encode(docs, rank_file()), rank_file())
    return tokens.select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table of a data-set folder."""
    folder, docs = job_dir(spark, "corpus", new_run_token()), read_table(spark, data_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/stage-{place}")
    return docs
