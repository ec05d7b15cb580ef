"""Custom exceptions raised by jobs."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class SchemaError(ValueError):
    """A declared column is missing from a table or has the wrong type."""


class DataError(ValueError):
    """A job in strict mode found invalid rows that it would otherwise exclude."""


class ModelError(ValueError):
    """A saved model is incomplete or incompatible with the rows to score."""


def raise_if_not_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example: {[row.asDict() for row in examples]}")
