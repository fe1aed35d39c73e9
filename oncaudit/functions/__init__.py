"""Column expressions used by the audit."""

from oncaudit.functions.specialty import classify_specialty, like_contains, service_lookup
from oncaudit.functions.text import (
    INTEGER_TEXT, band_flag, concat_strict, date_add_days, day_start, decode_yes_no,
    fold, is_true, recode_sentinel, row_total, text_match_folded, text_to_int,
    timestamp_to_date, zero_or_null,
)

__all__ = [
    "INTEGER_TEXT", "band_flag", "classify_specialty", "concat_strict",
    "date_add_days", "day_start", "decode_yes_no", "fold", "is_true",
    "like_contains", "recode_sentinel", "row_total", "service_lookup",
    "text_match_folded", "text_to_int", "timestamp_to_date", "zero_or_null",
]
