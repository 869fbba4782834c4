"""The secret scan against plain Python. All credentials here are made up for the test."""

import hashlib
import math
import os
import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

from tablelens.llm import queries, secrets

BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def evidence_in_python(token):
    text = token.replace("-", "+").replace("_", "/").replace("=", "")
    if len(text) < 2:
        return None
    alphabet = next(letters for letters in secrets.ENCODINGS if set(text) <= set(letters))
    n, k = len(text), len(alphabet)
    uniformity = (sum(text.count(c) ** 2 for c in alphabet) * k / n - n - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    codes = [alphabet.index(c) + 1 for c in text]
    halves = [code * 2 > k for code in codes]
    mixed = 2 * sum(halves) * (n - sum(halves))
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    if not mixed or mixed == n or not spread:
        return None
    runs = (sum(a != b for a, b in zip(halves, halves[1:])) - mixed / n) / math.sqrt(mixed * (mixed - n) / (n * n * (n - 1)))
    correlation = (sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread + 1 / n) * math.sqrt(n)
    if max(uniformity, abs(runs), abs(correlation)) >= secrets.DEVIATIONS:
        return None
    against = lambda kinds: -n * math.log(k) - math.log(6) - sum(math.log(share / len(c)) * sum(x in c for x in text) for c, share in kinds)
    if all(x in string.ascii_uppercase + "+/" for x in text):
        return min(against(secrets.ORDINARY), against(secrets.IN_CAPITALS) - math.log(secrets.CAPITALS))
    return against(secrets.ORDINARY)


def test_evidence_equals_plain_python(spark):
    rng = random.Random(11)
    tokens = ["".join(rng.choices(letters, k=rng.randrange(20, 90))) for letters in (*secrets.ENCODINGS, "ab", string.ascii_lowercase, BASE64 + "-_") for _ in range(25)]
    tokens += ["a" * 30, "=" * 20, "a" + "=" * 19, "path/to/some/internationalization", "ABAB" * 9]
    got = spark.createDataFrame([(t,) for t in tokens], "token string").select("token", secrets.evidence(F.col("token")).alias("e")).collect()
    for row in got:
        want = evidence_in_python(row.token)
        assert row.e == (None if want is None else pytest.approx(want)), row.token


def known_spans(text):
    """Kind, start and end of the known forms, by start and then by kind."""
    forms = [("assign", secrets.ASSIGNMENT, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, passes) in enumerate(forms) for m in re.finditer(pattern, text) if passes(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_reports_known_forms_of_every_document(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = queries.secret_spans(spark, folder)
    assert got.dtypes == [("doc_id", "bigint"), ("n_assign", "bigint"), ("n_access", "bigint"), ("n_hex", "bigint"), ("base_sha256", "string"), ("spans", "string")]
    rows = {r.doc_id: r for r in got.collect()}
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    assert len(docs) == len(rows)
    for doc in docs:
        spans, row = known_spans(doc.text or ""), rows[doc.doc_id]
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert set(listed.split(",")) <= set(row.spans.split(","))


def test_very_long_tokens_and_very_many_end_soon(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(BASE64, k=100_000)), " ".join("".join(rng.choices(BASE64, k=40)) for _ in range(2000)), "plain words " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: len(r.random) for r in secrets.find_secrets(docs).collect()}
    assert time.monotonic() - started < 60
    assert found[0] == 1 and found[1] > 1900 and found[2] == 0
