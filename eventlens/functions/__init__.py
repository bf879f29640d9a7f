"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from eventlens.functions.columns import (
    floor_div,
    is_page_view,
    plain_integer,
    strip_controls,
    to_ts,
    to_ts_millis,
    utc_day,
    utc_text,
    visitor_slot,
)

__all__ = [
    "floor_div",
    "is_page_view",
    "plain_integer",
    "strip_controls",
    "to_ts",
    "to_ts_millis",
    "utc_day",
    "utc_text",
    "visitor_slot",
]
