"""Column expressions shared by the jobs."""

from shoplens.functions.columns import (
    event_kind, is_purchase, is_view, clean_text, is_blank, hash_hex8, nan_to_null,
    ratio, utc_day, utc_month, utc_hour_start, utc_day_end, ceil_to_multiple,
    floor_to_multiple,
)
