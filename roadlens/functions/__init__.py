"""Column-to-column functions. All are built from pyspark.sql.functions, so they run
inside the JVM and take part in whole-stage code generation."""

from roadlens.functions.labels import decode_category
from roadlens.functions.numbers import parse_decimal, parse_double, parse_whole_number
from roadlens.functions.timestamps import parse_iso_timestamp, utc_month_start, utc_year
from roadlens.functions.paths import first_element, property_entry

__all__ = [
    "decode_category", "parse_decimal", "parse_double", "parse_whole_number",
    "parse_iso_timestamp", "utc_month_start", "utc_year", "first_element", "property_entry",
]
