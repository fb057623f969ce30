"""Column expressions built only from Spark's JVM functions (no Python UDFs)."""

from plumbline.functions.expressions import (
    category_key,
    is_usable_label,
    normalize_label,
    null_if_sentinel,
    round_half_even,
    stripped,
    unwrap_label,
    utc_date,
    utc_hour,
    utc_month,
)

__all__ = [
    "category_key",
    "is_usable_label",
    "normalize_label",
    "null_if_sentinel",
    "round_half_even",
    "stripped",
    "unwrap_label",
    "utc_date",
    "utc_hour",
    "utc_month",
]
