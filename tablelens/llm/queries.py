"""The corpus operators over a data-set folder, each ``(spark, data_dir)``.

Tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Tokenizer
files are looked for in the folder that the environment names in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import (
    benchmark_overlap, bpe_codec, exact_copies, filter_audit, line_chunks, line_labels, page_text, piece_counts, repeated_bytes, secrets, simhash,
    token_alignment, url_blocks,
)
from tablelens.sources.tables import job_dir, new_run_token, read_table, write_and_reload


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _joined_hash(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the credentials in it by kind, and where they are."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    both = F.transform(F.concat("known", "random"), lambda s, at: F.struct(s["start"].alias("start"), at.alias("at"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(both)).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words it shares with the benchmark in windows of ten words."""
    found = benchmark_overlap.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _joined_hash(F.col("items")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and greedy word pieces every document has."""
    return piece_counts.count_tokens(read_table(spark, data_dir, "documents"), bpe_codec.read_ranks(rank_file()))


#: (verdict, host, path) of the sites that are blocked, and of the parts of them that are allowed.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the rules for its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return url_blocks.judge_urls(pages, url_blocks.alias_links(pages), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its SimHash over three-word shingles and its group within three bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of over fifty words, in whole lines, that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return line_chunks.drop_repeated_chunks(docs, "n_removed_lines").select("doc_id", "n_removed_lines", "text")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the bytes in strings of a hundred that occur earlier, and a hash of the rest."""
    left = repeated_bytes.drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its counts and whether enough of it is content."""
    docs = read_table(spark, data_dir, "documents")
    return line_labels.judge(docs, line_labels.train(docs, read_table(spark, data_dir, "labels")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its byte-level BPE tokens, and the text that they decode to, as hashes."""
    encoded = bpe_codec.encode(read_table(spark, data_dir, "documents"), rank_file())
    return bpe_codec.decode(encoded, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how its tokens in a byte-level and a SentencePiece vocabulary match, and how usual the matches are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(
        read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    hashed = aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    hashed = write_and_reload(hashed, job_dir(spark, "token_links", new_run_token()))
    return token_alignment.count_links(hashed, ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of those with its text, and how many these are."""
    docs = read_table(spark, data_dir, "documents")
    found = exact_copies.find_copies(docs, exact_copies.build_index(exact_copies.digests(docs)))
    return found.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source and order of the five filters, what every step keeps and removes."""
    return filter_audit.audit(filter_audit.failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
