"""Lenient number parsing for values read from JSON or CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = "decimal(38,10)"


def parse_decimal(text: Column) -> Column:
    """Text to an exact decimal; NULL when it is not a number.

    Accepts plain and exponent forms ('80', '80.0', '1e2') with surrounding spaces.
    Casting through a decimal keeps 64-bit integers exact, which a double would not.
    """
    return F.trim(text).try_cast(_DECIMAL)


def parse_whole_number(text: Column, target: str = "bigint") -> Column:
    """Text to an integer type when it holds a whole value in range, else NULL."""
    value = parse_decimal(text)
    # The decimal rounds fractions below its scale away; a double still shows them.
    near = F.trim(text).try_cast("double")
    return F.when((value == F.floor(value)) & (near == F.rint(near)), value.try_cast(target))


def parse_double(text: Column) -> Column:
    """Text to a double when it is a decimal number, else NULL ('80d' is rejected, and so is what a double cannot hold)."""
    value = F.trim(text)
    number = F.when(value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), value.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
