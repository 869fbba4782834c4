"""Exact copies, filter interactions and token alignment, against brute force."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablelens.llm import exact_copies, filter_audit, queries, token_alignment

DOCS = "doc_id long, text string, source string, digest string, bucket int"


def frame(spark, rows):
    return spark.createDataFrame([(i, text, source, None, 1) for i, text, source in rows], DOCS).repartition(5)


def read(spark, data_root, name, table="documents"):
    return spark.read.parquet(os.path.join(data_root, name, f"{table}.parquet"))


# ---------------------------------------------------------------- exact copies


def copies_by_brute_force(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), hashlib.sha256(bare.encode()).hexdigest()) for bare, group in groups.items() for _, doc_id in group}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_copy_query_matches_brute_force(spark, data_root, scale):
    got = queries.exact_copy_groups(spark, os.path.join(data_root, scale))
    assert dict(got.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
    want = copies_by_brute_force([(r.doc_id, r.text) for r in read(spark, data_root, scale).collect()])
    rows = got.collect()
    assert len(rows) == len(want)
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 1000, 40_000])
def test_perfect_hash_gives_each_digest_its_own_slot(size):
    words = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    levels = exact_copies.perfect_hash(words)
    assert sorted(exact_copies.slots(words, levels)) == list(range(size))


def test_history_claims_its_texts_and_the_rest_is_grouped_apart(spark):
    index = exact_copies.build_index(exact_copies.digests(frame(spark, [(1, "a b", "s"), (2, "ab", "s"), (3, "c", "s")])))
    arrivals = frame(spark, [(10, "ab", "s"), (11, "new  text", None), (12, "new text", "s"), (13, None, "s"), (14, " \n", "s"), (14, " \n", "s"), (15, "x" * 3_000_000, "s")])
    got = sorted((r.doc_id, r.keep_id, r.copies) for r in exact_copies.find_copies(arrivals, index).collect())
    assert got == [(10, 1, 2), (11, 11, 2), (12, 11, 2), (13, 14, 3), (14, 14, 3), (14, 14, 3), (15, 15, 1)]
    left = exact_copies.drop_copies(arrivals, index)
    assert left.columns == arrivals.columns
    assert sorted(r.doc_id for r in left.collect()) == [11, 14, 14, 15]


def test_one_text_with_most_rows_and_empty_tables(spark):
    docs = frame(spark, [(i, "same" if i % 10 else f"other {i}", "s") for i in range(3000)])
    index = exact_copies.build_index(exact_copies.digests(docs))
    found = exact_copies.find_copies(docs, index)
    assert found.filter("copies = 2700 and keep_id = 1").count() == 2700 and found.count() == 3000
    none = docs.limit(0)
    assert exact_copies.find_copies(none, index).count() == 0
    empty = exact_copies.build_index(exact_copies.digests(none))
    assert empty.count() == 0 and exact_copies.find_copies(docs, empty).filter("keep_id = 1").count() == 2700


# ---------------------------------------------------------------- filters


def audit_by_brute_force(docs, labels):
    """One row for each source, order and step, from the documents themselves."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails, parts = {}, {}
    for doc_id, text, source in docs:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        fails[doc_id] = {letter for letter, fail in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)) if fail}
        parts.setdefault(source or "", []).append(doc_id)
    rows = []
    for part, ids in parts.items():
        shapley, made = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                redundant = sum(letter in fails[i] for i in ids) - len(gone)
                left -= gone
                shapley[letter] += len(gone)
                made.append((letter, part, "".join(order), step, len(left), len(gone), redundant, sum(fails[i] == {letter} for i in ids),
                             sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
        rows += [(*row[1:], shapley[row[0]]) for row in made]
    return sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_filter_query_matches_brute_force(spark, data_root, scale):
    got = queries.filter_interactions(spark, os.path.join(data_root, scale))
    assert [kind for _, kind in got.dtypes] == ["string", "string", "int"] + ["bigint"] * 7
    docs = [(r.doc_id, r.text, r.source) for r in read(spark, data_root, scale).collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read(spark, data_root, scale, "labels").collect()}
    assert sorted(tuple(r) for r in got.collect()) == audit_by_brute_force(docs, labels)


def test_filters_on_odd_rows(spark):
    rows = [(1, None, None), (2, "", "s"), (3, "W " * 300, "s"), (4, "W " * 300, ""), (5, "# " + " ".join(map(str, range(300))), "t"), (6, "ok " * 900_000, "t")]
    labels = spark.createDataFrame([(3, 1, None), (3, 1, None), (4, None, 1)], "doc_id long, quality int, toxic int")
    want = audit_by_brute_force(rows, {3: (1, 0), 4: (0, 1)})
    assert sorted(tuple(r) for r in filter_audit.audit(filter_audit.failure_cells(frame(spark, rows), labels)).collect()) == want
    assert filter_audit.audit(filter_audit.failure_cells(frame(spark, rows).limit(0), labels)).count() == 0
    assert filter_audit.audit(filter_audit.failure_cells(frame(spark, rows), labels.limit(0))).count() == 600 * 3


# ---------------------------------------------------------------- tokens


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def alignment_by_brute_force(texts, byte_level_path, piece_path):
    """Whole texts encoded at once, every pair of tokens compared by its bytes."""
    a_side, b_side = token_alignment.ByteLevelTokens(byte_level_path), token_alignment.PieceTokens(piece_path)
    whole = Tokenizer.from_file(byte_level_path)
    whole.encode_special_tokens = True
    docs = {}
    for doc_id, text in texts.items():
        data = (" " + text).encode() if text else b""
        sides = []
        for side, ids in ((a_side, whole.encode(" " + text, add_special_tokens=False).ids if text else []), (b_side, b_side.tokenizer.encode(text) if text else [])):
            ends = list(itertools.accumulate(len(side.data[i]) for i in ids))
            sides.append(([(i, end - len(side.data[i]), end) for i, end in zip(ids, ends)], b"".join(side.data[i] for i in ids)))
        (a, data_a), (b, data_b) = sides
        if data_a != data or data_b != data:
            a, b = [], []
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [(start, end) for start, end in zip([0, *cuts], cuts)]
        within = lambda side, group: ",".join(str(i) for i, start, end in side if group[0] <= start and end <= group[1])
        links = [(i, j) for i, start, end in a for j, s, e in b if start < e and s < end]
        docs[doc_id] = (len(a), len(b), ";".join(within(a, g) + "|" + within(b, g) for g in groups), len(groups), links)
    held = Counter(pair for *_, links in docs.values() for pair in set(links))
    top = Counter()
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    return {doc_id: (n_a, n_b, n_groups, len(links), sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links), groups)
            for doc_id, (n_a, n_b, groups, n_groups, links) in docs.items()}


def test_links_match_whole_texts_compared_pair_by_pair(spark, data_root, tokenizers, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", 300)
    texts = [r.text[:1500] for r in read(spark, data_root, "sf0.001").collect()[:60] if r.text]
    texts += ["  two  spaces \n\n \n after lines ", " ", "\n", "a ▁ b", "<s> <|endoftext|> <0x0A>", "x\x1c y!\x1c \x85z  w", "é̀ 漢字 ไทย 🙂🙂", "\0", "tab\tand\r\n more", "don't  we'll", "", None, texts[0]]
    docs = frame(spark, [(i, text, "s") for i, text in enumerate(texts)])
    token_alignment.align(docs, *tokenizers).write.parquet(path := os.path.join(spark.conf.get("spark.checkpoint.dir"), "aligned-test"))
    found = token_alignment.count_links(spark.read.parquet(path), ["n_a", "n_b", "n_groups", "n_links", "groups"])
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()}
    assert got == alignment_by_brute_force(dict(enumerate(texts)), *tokenizers)
    assert got[len(texts) - 2] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("scale", ["odd"])
def test_token_query_covers_every_document(spark, data_root, scale):
    got = queries.token_links(spark, os.path.join(data_root, scale))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [kind for _, kind in got.dtypes] == ["bigint"] * 7 + ["string"]
    rows = {r.doc_id: r for r in got.collect()}
    docs = read(spark, data_root, scale).collect()
    assert len(rows) == len(docs)
    assert all((rows[d.doc_id].groups_sha256 == "") == (rows[d.doc_id].n_a == 0) for d in docs)
    assert all(rows[d.doc_id].n_a == 0 for d in docs if not d.text)


def test_a_word_of_a_million_characters_and_no_documents(spark, tokenizers):
    docs = frame(spark, [(1, "ab" * 500_000, "s"), (2, "one", "s")])
    counts = {r.doc_id: (r.n_a, r.n_links) for r in token_alignment.align(docs, *tokenizers).collect()}
    assert counts[1][1] >= counts[1][0] > 100_000 and counts[2] == (1, 1)
    assert token_alignment.align(docs.limit(0), *tokenizers).count() == 0
