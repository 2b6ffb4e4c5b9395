"""Column expressions that encode ratings and statuses.

All lookups are literal maps evaluated inside generated code; they expect the
value already cleaned (stripped), and match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.domain import (
    DEFAULT_RATING_LABEL,
    HIGH_RISK_RATINGS,
    LABEL_CODE,
    RATING_LABEL,
    RATING_ORDINAL,
    STATUS_NUMBER,
)
from riskbook.functions.parsing import lookup, sql_lookup


def rating_ordinal(cleaned) -> Column:
    """Rating ordinal 1-5 used as a clustering feature; unknown or null give 1."""
    return lookup(RATING_ORDINAL, cleaned, 1).cast("int")


def rating_label(cleaned) -> Column:
    """Display label of a rating; unknown or null give Normal."""
    return lookup(RATING_LABEL, cleaned, DEFAULT_RATING_LABEL)


def rating_code(cleaned) -> Column:
    """Published rating code 1-5, numbering the display labels."""
    return lookup(LABEL_CODE, rating_label(cleaned)).cast("int")


def is_high_risk(cleaned) -> Column:
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.coalesce(c.isin(*HIGH_RISK_RATINGS), F.lit(False))


def status_number(cleaned) -> Column:
    """Loan status number: ACT 1, REF 2, JUD 3, CAS 4; anything else 1."""
    return lookup(STATUS_NUMBER, cleaned, 1).cast("int")


# DuckDB twins.

def sql_rating_ordinal(expr: str) -> str:
    return f"CAST({sql_lookup(RATING_ORDINAL, expr, 1)} AS INTEGER)"


def sql_rating_label(expr: str) -> str:
    return sql_lookup(RATING_LABEL, expr, DEFAULT_RATING_LABEL)


def sql_rating_code(expr: str) -> str:
    return f"CAST({sql_lookup(LABEL_CODE, sql_rating_label(expr))} AS INTEGER)"


def sql_is_high_risk(expr: str) -> str:
    listed = ", ".join(f"'{r}'" for r in HIGH_RISK_RATINGS)
    return f"coalesce(({expr}) IN ({listed}), false)"


def sql_status_number(expr: str) -> str:
    return f"CAST({sql_lookup(STATUS_NUMBER, expr, 1)} AS INTEGER)"
