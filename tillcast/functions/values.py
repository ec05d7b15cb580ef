"""Expressions for missing values, categorical encoding and row-wise means."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates do not skip NaN."""
    return nanvl(value, lit(None).cast("double"))


def nan_to_null_columns(column_names: Iterable[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies ``nan_to_null`` to each named column."""
    return {name: nan_to_null(name) for name in column_names}


def recode(value: Column, codes: Mapping[str, int]) -> Column:
    """Map strings to integer codes by exact match. Unmapped values become null."""
    return coalesce(*[when(value == label, code) for label, code in codes.items()])


def row_mean(columns: Sequence[Column]) -> Column:
    """Return the row-wise mean of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns) / len(columns)
