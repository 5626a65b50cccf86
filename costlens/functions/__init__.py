"""Column expressions used across the jobs (all native Spark expressions)."""

from costlens.functions.columns import (
    cohort_key,
    decode_indicator,
    join_keys,
    null_safe_on,
    quarter_label,
    quarter_ordinal,
    round_half_up,
    safe_ratio,
    sum_parts,
    utc_text,
)

__all__ = [
    "cohort_key",
    "decode_indicator",
    "join_keys",
    "null_safe_on",
    "quarter_label",
    "quarter_ordinal",
    "round_half_up",
    "safe_ratio",
    "sum_parts",
    "utc_text",
]
