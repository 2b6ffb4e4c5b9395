"""Column expressions that type and clean raw extract text.

Every rule is a built-in Spark SQL expression, so parsing runs inside
whole-stage code generation with no Python in the row path. Each helper has a
DuckDB twin (``sql_*``) producing the same value, used to state query results
as plain SQL in the tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.domain import NA_TOKENS

# Whitespace stripped from both ends of text: the Unicode White_Space set
# (tabs, line breaks, non-breaking and typographic spaces) plus the four ASCII
# separator controls \x1c-\x1f. The same set twice: as a character list for
# Spark's btrim, and as a regular-expression class for the SQL statements.
WS_CHARS = ("\t\n\x0b\f\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")
_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
STRIP_PATTERN = rf"^{_WS}+|{_WS}+$"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. Rejects decimal commas, lone signs,
# hexadecimal, type suffixes such as 1d, and NaN or Infinity words.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The only characters such a number can hold. Over text made of these alone,
# a number cast accepts exactly what NUMBER_PATTERN accepts, because the
# words, whitespace, suffixes and hexadecimal forms that the cast would also
# read all need some other character.
NUMBER_CHARS = "0123456789+-.eE"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """Null when the raw value is exactly a missing-value spelling."""
    c = _col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def strip_ws(c) -> Column:
    """Remove surrounding Unicode whitespace; keep case and accents.

    A character-set trim, not a regular expression: one pass over each end.
    """
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_text(c) -> Column:
    """Missing spellings to null, strip whitespace, and empty text to null.

    Most values begin and end with a visible ASCII character. They have nothing to
    strip, which is cheaper to see than to trim them.
    """
    c = _col(c)
    bare = (c >= "!") & (c < "\x7f") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(~c.isin(*NA_TOKENS), F.when(bare, c).otherwise(F.nullif(strip_ws(c), F.lit(""))))


def read_number(text) -> Column:
    """Read already cleaned text (see ``clean_text``) as a double; anything
    not a plain number is null.

    Text made only of NUMBER_CHARS goes to a tolerant cast, which returns
    null for malformed sequences such as ``1.2.3`` or ``--1``; any other
    character makes the value null. This equals matching NUMBER_PATTERN and
    casting, without running a regular expression per value. The text is
    used twice, so give it a column of its own in an earlier projection:
    Catalyst then computes it once rather than once per use.
    """
    text = _col(text)
    return F.when(F.translate(text, NUMBER_CHARS, "") == F.lit(""), text.try_cast("double"))


def parse_number(c) -> Column:
    """Read raw text as a double: ``read_number`` of the cleaned text."""
    return read_number(clean_text(c))


def canonical_id(c) -> Column:
    """A numeric id read as a number and truncated toward zero: 0012.0 -> 12."""
    return parse_number(c).try_cast("bigint")


def read_id(text) -> Column:
    """``canonical_id`` of already cleaned text."""
    return read_number(text).try_cast("bigint")


def is_unreadable_number(c) -> Column:
    """True when a value is present and not a missing spelling, yet is no number."""
    return F.coalesce(na_to_null(c).isNotNull() & parse_number(c).isNull(), F.lit(False))


def round_half_even(c, digits: int) -> Column:
    """Round a double half-to-even on the scaled value, as NumPy and pandas do."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(part, whole) -> Column:
    """100 * part / whole as a double, null when whole is 0 or null."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))


def lookup(mapping: dict, c, default=None) -> Column:
    """Exact lookup of a value in a small literal map, with a default."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    found = F.try_element_at(F.create_map(*pairs), _col(c))
    return found if default is None else F.coalesce(found, F.lit(default))


# ---------------------------------------------------------------------------
# DuckDB twins, for SQL statements of query results.

_SQL_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def sql_clean_text(expr: str) -> str:
    return (f"NULLIF(regexp_replace(CASE WHEN ({expr}) IN ({_SQL_NA_LIST}) THEN NULL "
            f"ELSE ({expr}) END, '{STRIP_PATTERN}', '', 'g'), '')")


def sql_parse_number(expr: str) -> str:
    s = sql_clean_text(expr)
    return (f"CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN[1:-1]}') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def sql_canonical_id(expr: str) -> str:
    return f"TRY_CAST(trunc({sql_parse_number(expr)}) AS BIGINT)"


def sql_round_half_even(expr: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"(round_even(({expr}) * {scale!r}, 0) / {scale!r})"


def sql_percent(part: str, whole: str) -> str:
    return f"(CAST(100.0 AS DOUBLE) * ({part}) / NULLIF(CAST(({whole}) AS DOUBLE), 0))"


def sql_lookup(mapping: dict, expr: str, default=None) -> str:
    def lit(v):
        return "'" + v.replace("'", "''") + "'" if isinstance(v, str) else repr(v)
    whens = " ".join(f"WHEN ({expr}) = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    tail = f" ELSE {lit(default)}" if default is not None else ""
    return f"(CASE {whens}{tail} END)"
