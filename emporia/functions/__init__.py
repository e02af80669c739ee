"""Column expressions: parsing, text clean-up, money and file paths."""

from emporia.functions.money import exact_mean, exact_sum, round_half_even, round_half_up, tier
from emporia.functions.parsing import (
    blank_to_null,
    decimal_from_text,
    double_from_text,
    int_from_text,
    iso_date,
    iso_date_midnight,
    iso_timestamp,
    minutes_between,
)
from emporia.functions.text import clean_person_name, strip_whitespace, title_case

__all__ = [
    "blank_to_null",
    "clean_person_name",
    "decimal_from_text",
    "double_from_text",
    "exact_mean",
    "exact_sum",
    "int_from_text",
    "iso_date",
    "iso_date_midnight",
    "iso_timestamp",
    "minutes_between",
    "round_half_even",
    "round_half_up",
    "strip_whitespace",
    "tier",
    "title_case",
]
