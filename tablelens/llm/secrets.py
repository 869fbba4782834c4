"""Credentials in texts: known forms, and tokens that look random.

Known forms are found by pattern. Of the other long tokens, each is read in the
encoding that its characters suggest and put through tests of randomness: how
evenly it uses the alphabet, how often it changes between its halves, and
whether neighbours are correlated. A token that passes is reported if ordinary
text is unlikely to produce it. Longer tokens give more evidence, and the limit
is set over all tokens of the corpus together, so that only a small share of
the reported ones is expected to be ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.storage import saved

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
#: A whole run of hexadecimal digits; shorter runs never count.
HEX_KEY = r"(?<![0-9a-f])[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings from the narrowest to the widest; a token is read in the first that has all its characters.
ENCODINGS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER + DIGITS + "+/")
#: Chance of a character in long tokens of ordinary text, such as names, paths and compound words, by its kind.
ORDINARY = ((LOWER, 0.86), (UPPER, 0.06), (DIGITS, 0.05), ("+/", 0.03))
#: Share of long tokens that are words in capitals, and in them the chance of a character by its kind.
CAPITALS, IN_CAPITALS = 0.01, ((UPPER, 0.97), ("+/", 0.03))
#: Standard deviations within which each test must lie.
DEVIATIONS = 3.3
#: Share of the reported tokens that may be ordinary text.
FALSE_SHARE = 0.01
#: Evidence is counted in tenths, up to where no corpus is large enough to ask for more.
MOST_EVIDENCE = 10_000


def matches(text: Column, pattern: str, passes: Callable[[Column], Column]) -> Column:
    """Start, end and string of the leftmost non-overlapping matches that pass, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    none = F.array().cast("array<struct<start: int, end: int, string: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        new = F.array(F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("string")))
        return F.struct(end.alias("at"), F.when(passes(pair["match"]), F.concat(state["found"], new)).otherwise(state["found"]).alias("found"))

    taken = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(F.size(found) == 0, none).otherwise(taken)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also within lambdas."""
    return F.transform(F.array(value), use)[0]


def _tests(text: Column, alphabet: Column, codes: Column, mean: Column) -> Column:
    """Whether a text uses its alphabet evenly, changes between its halves as often as chance would, and has uncorrelated neighbours."""
    n, k = F.size(codes).cast("double"), F.length(alphabet).cast("double")
    uses = F.transform(F.split(alphabet, ""), lambda letter: F.when(letter == "", 0).otherwise(n - F.length(F.replace(text, letter, F.lit("")))))
    squares = F.aggregate(uses, F.lit(0.0), lambda total, use: total + use * use)
    uniformity = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    def runs(halves: Column) -> Column:
        high = _count(halves, "1").cast("double")
        mixed = 2 * high * (n - high)
        changes = (2 * n - F.length(F.replace(halves, F.lit("01"), F.lit(""))) - F.length(F.replace(halves, F.lit("10"), F.lit("")))) / 2
        return F.try_divide(changes - mixed / n, F.sqrt(mixed * (mixed - n) / (n * n * (n - 1))))

    changes = _with(F.array_join(F.transform(codes, lambda code: F.when(code * 2 > k, "1").otherwise("0")), ""), runs)
    spread = F.aggregate(codes, F.lit(0.0), lambda total, code: total + (code - mean) * (code - mean))
    nexts = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: (a - mean) * (b - mean))
    correlation = (F.try_divide(F.aggregate(nexts, F.lit(0.0), lambda total, product: total + product), spread) + 1 / n) * F.sqrt(n)
    # A token in one half of its alphabet, or of one character, has no value in a test and isn't random.
    return (uniformity < DEVIATIONS) & (F.abs(changes) < DEVIATIONS) & (F.abs(correlation) < DEVIATIONS)


def _unlikely(text: Column, alphabet: Column) -> Column:
    """The log of how much likelier random characters produce the text than ordinary text does."""
    n = F.length(text).cast("double")
    # The alphabet is picked after the text is seen, which makes a match as many times as likely.
    random = -n * F.log(F.length(alphabet).cast("double")) - math.log(len(ENCODINGS))
    unlikely, capitals = random, random - math.log(CAPITALS)
    for characters, share in ORDINARY:
        unlikely = unlikely - _count(text, characters) * math.log(share / len(characters))
    for characters, share in IN_CAPITALS:
        capitals = capitals - _count(text, characters) * math.log(share / len(characters))
    in_capitals = _count(text, "".join(characters for characters, _ in IN_CAPITALS)) == n
    return F.when(in_capitals, F.least(unlikely, capitals)).otherwise(unlikely)


def evidence(token: Column) -> Column:
    """How far a token speaks against ordinary text, as a natural logarithm; null if it isn't random in its encoding.

    The work grows with the length of the token, not with its square.
    """
    def judge(text: Column, alphabet: Column) -> Column:
        letters = F.filter(F.split(text, ""), lambda letter: letter != "")
        codes = F.transform(letters, lambda letter: F.position(letter, alphabet).cast("double"))
        mean = lambda codes: F.aggregate(codes, F.lit(0.0), lambda total, code: total + code) / F.size(codes)
        random = _with(codes, lambda codes: _with(mean(codes), lambda mean: _tests(text, alphabet, codes, mean)))
        return F.when(random, _unlikely(text, alphabet))

    # Without its padding a token can be too short for any test.
    def read(text: Column) -> Column:
        alphabet = F.coalesce(*[F.when(_count(text, letters) == F.length(text), F.lit(letters)) for letters in ENCODINGS])
        return F.when(F.length(text) > 1, _with(alphabet, lambda alphabet: judge(text, alphabet)))

    return _with(F.translate(token, "-_=", "+/"), read)


def least_evidence(counts: dict[int, int], tokens: int) -> float:
    """The smallest evidence, in tenths, at which the false share is kept over ``tokens`` tested tokens.

    ``exp(-evidence)`` bounds the chance of as much evidence in ordinary text, so the step-up rule of Benjamini
    and Hochberg applies: the lowest limit at which ``tokens`` such chances are within the share of those above it.
    """
    above, limit = 0, math.inf
    for tenths in sorted(counts, reverse=True):
        above += counts[tenths]
        if tokens * math.exp(-tenths / 10) <= FALSE_SHARE * above:
            limit = tenths
    return limit


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's credentials.

    Returns ``doc_id``, ``known`` and ``random``: arrays of kind, start and end, by start, in code points with the
    end excluded. Kinds are ``assign``, ``access`` and ``hex`` for known forms and ``random`` for tokens without
    one that pass the tests. A null or empty text has none; repeated rows each give a row. Texts and tokens of any length are
    read whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = (
        ("assign", ASSIGNMENT, lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6),
        ("access", ACCESS_KEY, lambda match: F.length(match) >= 20),
        ("hex", HEX_KEY, lambda match: F.lit(True)),
    )

    def labelled(order: int, kind: str) -> Callable[[Column], Column]:
        return lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))

    spans = [F.transform(matches(text, pattern, passes), labelled(order, kind)) for order, (kind, pattern, passes) in enumerate(forms)]
    found = saved(docs.select("doc_id", F.array_sort(F.concat(*spans)).alias("known"), matches(text, TOKEN, lambda match: F.lit(True)).alias("tokens")))

    apart = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
    scored = F.transform(apart, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.floor(10 * evidence(t["string"])).alias("tenths")))
    scored = saved(found.select("doc_id", "known", scored.alias("tokens")))
    # Tokens that aren't random have no evidence, which least() would skip; they count as tested alone.
    tenths = F.when(F.col("tenths").isNotNull(), F.least("tenths", F.lit(MOST_EVIDENCE)))
    counts = scored.select(F.explode("tokens.tenths").alias("tenths")).groupBy(tenths.alias("tenths")).count().collect()
    limit = least_evidence({row.tenths: row["count"] for row in counts if row.tenths is not None}, sum(row["count"] for row in counts))

    def as_span(s: Column, kind: Column) -> Column:
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    return scored.select(
        "doc_id", F.transform("known", lambda s: as_span(s, s["kind"])).alias("known"),
        F.transform(F.filter("tokens", lambda t: t["tenths"] >= F.lit(limit)), lambda s: as_span(s, F.lit("random"))).alias("random"),
    )
