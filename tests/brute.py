"""Plain-Python restatements of the SQL-log and result-comparison rules, for tests."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

KEYWORDS = ["INSERT", "UPDATE", "DELETE", "DROP", "ALTER", "TRUNCATE", "CREATE", "MERGE", "GRANT", "REVOKE"]
WS = " \t\n\r\x0b\x0c"


def clean(reply):
    if reply is None:
        return None
    s = reply.strip(WS)
    s = re.sub(r"^```(?:[sS][qQ][lL])?", "", s, count=1)
    s = re.sub(r"```$", "", s, count=1)
    return s.strip(WS)


def unsafe_keyword(sql):
    if sql is None:
        return None
    m = re.search(r"(?<![^\W_])(" + "|".join(KEYWORDS) + r")(?![^\W_])", sql, re.I)
    return m.group(1).upper() if m else None


def with_limit(sql, max_rows=200):
    if sql is None:
        return None, False
    s = re.sub(r"[\s;]+$", "", sql)
    if re.search(r"(?<![^\W_])LIMIT\s+[0-9]+$", s, re.I):
        return s, False
    return s + f"\nLIMIT {max_rows}", True


def first_error_line(err, n=500):
    if err is None:
        return None
    for line in re.split(r"\r\n|\r|\n", err):
        if line.strip(WS):
            return line.strip(WS)[:n]
    return None


def valid_questions(rows):
    """rows: (question_id, suite, question, reference_sql, compare_columns, numeric_tolerance)."""
    distinct = {(r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in rows}
    count = {}
    for r in distinct:
        count[r[0]] = count.get(r[0], 0) + 1
    out = {}
    for r in distinct:
        if count[r[0]] > 1 or len(r[4]) == 0 or (r[5] is not None and r[5] < 0):
            continue
        out[r[0]] = {"suite": r[1], "question": r[2], "n": len(r[4]), "tol": r[5] or 0.0}
    return out


def norm_cell(c):
    if c is None:
        return None
    t = c.strip()
    if t == "null":
        return None
    if re.fullmatch(r"-?[0-9]+", t):
        return str(int(t))
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", t):
        d = Decimal(repr(float(t))).quantize(Decimal("0.01"), ROUND_HALF_UP)
        s = format(d.normalize(), "f")
        return "0" if s in ("-0", "0") else s
    return c


def is_num(v):
    return v is not None and not v.startswith('"')


def sort_key(values):
    return [(0, 0.0, "") if v is None else (1, float(v), "") if is_num(v) else (2, 0.0, v) for v in values]


def compare_exact(ref, agt):
    a = sorted(ref, key=lambda v: json.dumps(v))
    b = sorted(agt, key=lambda v: json.dumps(v))
    return a == b


def compare_tol(ref, agt, tol):
    if len(ref) != len(agt):
        return False
    for x, y in zip(sorted(ref, key=sort_key), sorted(agt, key=sort_key)):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if not (is_num(p) and is_num(q)):
                return False
            try:
                if abs(Decimal(p) - Decimal(q)) > Decimal(str(tol)):
                    return False
            except InvalidOperation:
                return False
    return True
