"""Read and write UTF-8 CSV with a header row, so that data round-trips losslessly.

Spark's defaults would trim whitespace from names, treat backslashes as escapes and conflate empty strings with null.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, replace
from pyspark.sql.types import StructType

from tillcast.schemas import STRING, WALL_CLOCK, struct_of
from tillcast.sources.folders import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, target: Folder) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return a DataFrame that reads the written CSV."""
    _csv_writer(df).csv(target.path)
    return read_csv(target, df.schema, line_end="\n")


def write_partitioned_csv(
    df: DataFrame, target: Folder, partition_columns: Sequence[str]
) -> None:
    """Overwrite ``target`` with CSV, writing one ``column=value`` folder per non-empty partition."""
    _csv_writer(df).partitionBy(*partition_columns).csv(target.path)


def read_csv(
    source: Folder, schema: StructType | None = None, line_end: str | None = None
) -> DataFrame:
    """Read CSV, failing on a mismatched header or malformed row. Types are inferred only if no schema is given."""
    # Use a null sentinel that matches no real value, so only unquoted empty fields are read as null.
    reader = source.spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    # Files are splittable across tasks unless a field spans multiple lines.
    may_have_strings = schema is None or any(
        field.dataType == STRING for field in schema
    )
    is_multiline = may_have_strings and _has_unbalanced_quotes(source)
    return reader.csv(
        source.path,
        schema=schema,
        inferSchema=schema is None,
        multiLine=is_multiline,
        lineSep=line_end,
    )


def read_csv_by_name(source: Folder, schema: StructType) -> DataFrame:
    """Read CSV, matching columns by name rather than position. Columns not in ``schema`` are read as strings."""
    declared_types = {field.name: field.dataType for field in schema}
    header = source.spark.read.options(**_CSV_OPTIONS).csv(source.path).columns
    return read_csv(
        source, struct_of(**{name: declared_types.get(name, STRING) for name in header})
    )


def _has_unbalanced_quotes(source: Folder) -> bool:
    """Return whether any line has an odd quote count, indicating a multiline field. Scans splits in parallel."""
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return (
        not source.spark.read.text(source.path).filter(quote_count % 2 == 1).isEmpty()
    )


def _csv_writer(df: DataFrame):
    # The cast formats timestamps as 2023-03-05 09:58:00, with fractional seconds only when they are non-zero.
    timestamp_casts = {
        field.name: col(field.name).cast("string")
        for field in df.schema
        if field.dataType == WALL_CLOCK
    }
    return (
        df.withColumns(timestamp_casts)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, lineSep="\n")
    )
