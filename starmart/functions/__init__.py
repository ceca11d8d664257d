"""Column expressions shared by the dimension, fact and report builders."""

from starmart.functions.calendar import (
    calendar_date, date_attributes, days_between, meridiem, second_of_day, seconds_between,
    time_attributes, time_of_day_text,
)
from starmart.functions.money import TOP_BAND, VALUE_BANDS, line_amount, value_band, whole_units

__all__ = [
    "TOP_BAND", "VALUE_BANDS", "calendar_date",
    "date_attributes", "days_between", "line_amount", "meridiem",
    "second_of_day", "seconds_between", "time_attributes", "time_of_day_text", "value_band",
    "whole_units",
]
