"""Read the input tables in a data folder and validate them against their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import SchemaError
from tillcast.schemas import INPUT_TABLES
from tillcast.session import run_concurrently
from tillcast.sources.csv_files import read_csv_by_name
from tillcast.sources.folders import Folder
from tillcast.sources.uploads import read_upload_folder


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the file or folder ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``.

    The ``till_files`` table may also be a folder of that name containing the raw uploads.
    """
    candidates = [f"{name}.parquet", f"{name}.csv"] + (
        [name] if name == "till_files" else []
    )
    for candidate in candidates:
        source = Folder(spark, data_dir) / candidate
        if source.exists():
            return source
    raise FileNotFoundError(f"{data_dir} holds none of {candidates}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its schema and return the declared columns."""
    source = locate_table(spark, data_dir, name)
    schema = INPUT_TABLES[name]
    if source.path.endswith(".parquet"):
        df = _read_parquet(source, schema)
    elif source.path.endswith(".csv"):
        df = read_csv_by_name(source, schema)
    else:
        df = read_upload_folder(source)
    return check_schema(df, schema, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently with ``read_table``."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )


def read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, from which all features, samples and models are derived."""
    return read_table(spark, data_dir, "sales_history")


def spread(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition by the first column if parsing or formatting would otherwise leave half the cores idle.

    Large tables already have enough input splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = 2 * df.rdd.getNumPartitions() <= num_cores * splits_per_core
    return df.repartition(num_cores, df.columns[0]) if needs_repartition else df


def check_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the declared columns, or raise ``SchemaError`` listing any that are missing or have the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)


def _read_parquet(source: Folder, schema: StructType) -> DataFrame:
    """Read a Parquet table, using the declared types for its ``name=value`` partition columns.

    Spark's partition type inference would otherwise read small ids as ints and station 007 as the number 7.
    """
    df = source.spark.read.parquet(source.path)
    actual_types = dict(df.dtypes)
    mismatched = [
        field
        for field in schema
        if actual_types.get(field.name) not in (None, field.dataType.simpleString())
    ]
    if not mismatched:
        return df
    files = df.select("_metadata.file_path").take(1)
    partition_fields = {
        field.name: field
        for field in mismatched
        for file in files
        if f"/{field.name}=" in file.file_path
    }
    return source.read_parquet(
        StructType([partition_fields.get(field.name, field) for field in df.schema])
    )
