"""Domain-neutral DataFrame operators.

They take column names as arguments, so they apply to any table with the
right shape, not only to the audit's sources.
"""

from oncaudit.operators.dedup import distinct_rows, group_count, row_copies
from oncaudit.operators.eav import document_links, list_answers, text_answers
from oncaudit.operators.firsts import first_per_group
from oncaudit.operators.joins import (
    left_join_chain, split_null_keys, with_null_columns,
)
from oncaudit.operators.pivot import pivot_any, pivot_count
from oncaudit.operators.ranking import with_positions
from oncaudit.operators.windows import day_window_sums, range_pairs

__all__ = [
    "day_window_sums", "distinct_rows", "document_links",
    "first_per_group", "group_count", "left_join_chain", "list_answers",
    "pivot_any", "pivot_count", "range_pairs", "row_copies", "split_null_keys",
    "text_answers", "with_null_columns", "with_positions",
]
