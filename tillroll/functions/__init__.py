"""Column expressions shared by the reports: date parsing, measures and record encoding."""

from tillroll.functions.dates import parse_mdy
from tillroll.functions.measures import mean, money_sum, rating_band, unit_sum
from tillroll.functions.records import json_value, record_key

__all__ = ["parse_mdy", "mean", "money_sum", "unit_sum", "rating_band", "json_value", "record_key"]
