"""Column expressions shared by operators and jobs."""

from shardfold.functions.temporal import (
    DEFAULT_VERSION,
    SLICE_FLOOR,
    covered_by_slices,
    month_partition,
    month_slice,
    run_month,
    run_text,
    slice_boundaries,
    slice_count,
    slice_predicates,
    slice_table,
    time_lit,
    version_key,
)

__all__ = [
    "DEFAULT_VERSION",
    "SLICE_FLOOR",
    "covered_by_slices",
    "month_partition",
    "month_slice",
    "run_month",
    "run_text",
    "slice_boundaries",
    "slice_count",
    "slice_predicates",
    "slice_table",
    "time_lit",
    "version_key",
]
