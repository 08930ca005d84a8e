"""Reading nested road objects: first elements and named properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(array: Column) -> Column:
    """First element of an array; NULL for a NULL or empty array (never an error)."""
    return F.get(array, 0)


def property_entry(properties: Column, name: str) -> Column:
    """First entry of a name/value list whose name equals ``name`` ignoring case.

    Entries with a NULL name are skipped. The entry is returned whole, so a caller can
    tell "no match" (NULL entry) from "match without a value" (entry with NULL value).
    """
    wanted = name.lower()
    matches = F.filter(properties, lambda p: p["navn"].isNotNull() & (F.lower(p["navn"]) == F.lit(wanted)))
    return F.get(matches, 0)
