"""Structured Streaming jobs over arriving order lines."""

from starmart.streaming.lines import (
    append_line_values, country_revenue_state, daily_revenue_state, priced_lines, publish_totals,
    read_line_stream,
)

__all__ = ["append_line_values", "country_revenue_state", "daily_revenue_state", "priced_lines",
           "publish_totals", "read_line_stream"]
