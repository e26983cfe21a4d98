"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from flightmill.sources.schemas import TABLES


class SchemaMismatchError(ValueError):
    """A declared column is missing from the input or has a different type."""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the on-time performance table from a data directory."""
    return read_table(spark, data_dir, "on_time_performance")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    Spark sizes tasks by compressed bytes, which yields too few when rows are expensive to parse.
    Large inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def count_partition_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the row count of the largest partition."""
    sizes = df.select(spark_partition_id().alias("part")).groupBy("part").count()
    total, largest = sizes.agg(F.sum("count"), F.max("count")).first()
    return total or 0, largest or 0


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the table's schema, failing fast on a missing or mistyped column.

    Without this validation, Spark would fill a missing column with nulls.
    """
    _require_columns(spark.read.parquet(path).schema, TABLES[table], path)
    return spark.read.schema(TABLES[table]).parquet(path).select(*TABLES[table].names)


def _require_columns(
    actual_schema: StructType, expected_schema: StructType, path: str
) -> None:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at this path."""
    files = spark.read.format("binaryFile").load(path)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0]


def read_json_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read plain or compressed JSON Lines with the table's schema, failing on a malformed line."""
    return spark.read.schema(TABLES[table]).option("mode", "FAILFAST").json(path)


def stream_files(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's Parquet files from a directory, processing each new file once."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def register_views(**tables: DataFrame) -> None:
    """Register the tables as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
