"""Column expressions used across the pipelines."""

from tallyline.functions.columns import (
    OPEN_END, assemble_timestamp, at_midnight, composite_key, conform, division_of, full_name, left, minus_minutes,
    month_start, natural_account_of, ntz, open_end, previous_sunday, previous_weekday,
    report_status, right, safe_ratio, size_band, title_case, total_contract, year_start,
)

__all__ = [
    "OPEN_END", "assemble_timestamp", "at_midnight", "composite_key", "conform", "division_of", "full_name", "left",
    "minus_minutes", "month_start", "natural_account_of", "ntz", "open_end", "previous_sunday",
    "previous_weekday", "report_status", "right", "safe_ratio", "size_band", "title_case",
    "total_contract", "year_start",
]
