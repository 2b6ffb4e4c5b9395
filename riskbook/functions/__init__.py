"""Column-level helpers: parsing, rounding, lookups and distances."""

from riskbook.functions.parsing import (
    canonical_id,
    clean_text,
    is_unreadable_number,
    lookup,
    na_to_null,
    parse_number,
    percent,
    round_half_even,
    strip_ws,
)

__all__ = [
    "canonical_id", "clean_text", "is_unreadable_number", "lookup", "na_to_null",
    "parse_number", "percent", "round_half_even", "strip_ws",
]
