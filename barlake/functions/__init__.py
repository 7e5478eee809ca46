"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from barlake.functions.dates import date_text, parse_bar_date
from barlake.functions.labels import DIRECTIONS, price_direction
from barlake.functions.returns import daily_return, round_half_away
from barlake.functions.split import split_bucket, split_label

__all__ = [
    "DIRECTIONS",
    "daily_return",
    "date_text",
    "parse_bar_date",
    "price_direction",
    "round_half_away",
    "split_bucket",
    "split_label",
]
