"""Column expressions shared by the operators: cleaning, rounding, safe ratios and labels."""

from caskflow.functions.cleaning import clean_text, parse_iso_date, to_volume
from caskflow.functions.numeric import as_double, money, ratio, round_half_away

__all__ = [
    "as_double", "clean_text", "money", "parse_iso_date", "ratio", "round_half_away",
    "to_volume",
]
