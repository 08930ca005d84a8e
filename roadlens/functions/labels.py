"""Road-category codes to display labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schemas import CATEGORY_LABELS


def decode_category(code: Column, labels: dict[str, str] = CATEGORY_LABELS) -> Column:
    """Label of a category code. Case-sensitive; other codes and NULL pass through."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(mapping, code), code)
