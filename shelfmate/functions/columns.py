"""Control over when a column is computed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """The same value, behind a generator so that later steps do not recompute it at every use."""
    return F.explode(F.array(value))
