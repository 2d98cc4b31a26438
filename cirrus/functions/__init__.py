"""Column expressions shared by the operators: coercion, rounding, labels, time."""

from cirrus.functions.compass import COMPASS_POINTS, compass
from cirrus.functions.rounding import (celsius_label, one_decimal_text, round_one_decimal,
                                       round_whole, whole_number_text)
from cirrus.functions.text import (fold_name, is_decimal_text, is_integer_text,
                                   normalise_description, to_decimal, to_integer)
from cirrus.functions.timestamps import (clock_minutes, day_number, parse_iso_date,
                                         parse_run_stamp, utc_date)

__all__ = [
    "COMPASS_POINTS", "compass", "celsius_label", "one_decimal_text",
    "round_one_decimal", "round_whole", "whole_number_text", "fold_name", "is_decimal_text",
    "is_integer_text", "normalise_description", "to_decimal", "to_integer", "clock_minutes",
    "day_number", "parse_iso_date", "parse_run_stamp", "utc_date",
]
