"""Text helpers: SQL reply cleaning, keyword checks, error lines, canonical keys."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Write, DDL and privilege keywords that mark a reply as unsafe.
UNSAFE_KEYWORDS = (
    "INSERT", "UPDATE", "DELETE", "DROP", "ALTER",
    "TRUNCATE", "CREATE", "MERGE", "GRANT", "REVOKE",
)

_WORD_CHAR = r"[\p{L}\p{N}_]"
UNSAFE_PATTERN = (
    r"(?i)(?<!" + _WORD_CHAR + r")(" + "|".join(UNSAFE_KEYWORDS) + r")(?!" + _WORD_CHAR + r")"
)
TRAILING_LIMIT_PATTERN = r"(?i)(?<![\p{L}\p{N}_])LIMIT\s+[0-9]+$"


def strip_outer_ws(col: Column) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks (``trim`` keeps newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_reply(col: Column) -> Column:
    """SQL text of a model reply: outer white space, one opening fence (optionally
    tagged ``sql`` in any case) and one closing fence removed. NULL stays NULL."""
    s = strip_outer_ws(col)
    s = F.regexp_replace(s, r"^```(?i:sql)?", "")
    s = F.regexp_replace(s, r"```$", "")
    return strip_outer_ws(s)


def strip_trailing_terminators(col: Column) -> Column:
    """Drop trailing white space and semicolons."""
    return F.regexp_replace(col, r"[\s;]+$", "")


def evenly_spaced(sql: Column) -> Column:
    """An SQL text with even white space: equal for texts that differ only in the white space between their words.

    Quoted parts keep theirs. A text with a comment or a backslash is left as it is: a line break can end a comment,
    and a backslash can keep a quote open.
    """
    even = F.regexp_replace(sql, r"""('[^']*'|"[^"]*"|`[^`]*`)|[ \t\r\n]+""", "$1 ")
    return F.when(sql.rlike(r"--|/\*|\\"), sql).otherwise(even)


def with_row_limit(col: Column, max_rows: int = 200) -> tuple[Column, Column]:
    """(sql, limit_added): the text ends in ``LIMIT n`` or gets ``\\nLIMIT max_rows``."""
    s = strip_trailing_terminators(col)
    has_limit = s.rlike(TRAILING_LIMIT_PATTERN)
    sql = F.when(s.isNull(), F.lit(None).cast("string")).when(has_limit, s).otherwise(
        F.concat(s, F.lit(f"\nLIMIT {max_rows}"))
    )
    added = F.when(s.isNull(), F.lit(False)).otherwise(~has_limit)
    return sql, added


def unsafe_keyword(col: Column) -> Column:
    """Upper-case leftmost write/DDL/privilege keyword of a text, or NULL."""
    kw = F.regexp_extract(col, UNSAFE_PATTERN, 1)
    return F.when(col.isNull() | (kw == ""), F.lit(None).cast("string")).otherwise(F.upper(kw))


def first_error_line(col: Column, max_chars: int = 500) -> Column:
    """First line holding a non-blank character, trimmed and cut; NULL when none."""
    line = strip_outer_ws(F.regexp_extract(col, r"^\s*([^\r\n]*)", 1))
    return F.when(col.isNull() | (line == ""), F.lit(None).cast("string")).otherwise(
        F.substring(line, 1, max_chars)
    )


@arrow_udf(T.StringType())
def nfc(values: pa.Array) -> pa.Array:
    """Unicode NFC form, made once for each distinct text of an Arrow batch."""
    coded = values.dictionary_encode()
    forms = [unicodedata.normalize("NFC", text) for text in coded.dictionary.to_pylist()]
    return pa.array(forms, pa.string()).take(coded.indices)


def tidy_text(col: Column) -> Column:
    """A free text in NFC form, with white space runs made one blank and outer blanks removed."""
    return F.regexp_replace(F.regexp_replace(nfc(col), r"(?U)\s+", " "), r"^ | $", "")


def canonical_key(col: Column) -> Column:
    """Grouping key of a free text: the tidy text in lower case; an empty result is NULL."""
    s = F.lower(tidy_text(col))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
