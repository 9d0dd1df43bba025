"""Readers for exports, which hold one ``<name>.parquet`` file or directory per table or feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens.schema import FEED_SCHEMAS, TABLES


def get_declared_schema(name: str) -> StructType | str:
    """Return the schema of a table or feed. Passing it to a reader avoids an inference job."""
    return TABLES[name].struct if name in TABLES else FEED_SCHEMAS[name]


def export_path(export_dir: str, name: str) -> str:
    """Return the path of a table or feed within an export."""
    return f"{export_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the declared schema of the named table or feed."""
    return spark.read.schema(get_declared_schema(name)).parquet(path)


def read_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Read one table or feed from an export."""
    return read_parquet(spark, export_path(export_dir, name), name)


def read_export(
    spark: SparkSession, export_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given tables or feeds from an export, keyed by name."""
    return {name: read_table(spark, export_dir, name) for name in names}


def stream_parquet(
    spark: SparkSession, path: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files of the named table or feed in arrival order."""
    reader = spark.readStream.schema(get_declared_schema(name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def stream_table(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """Stream one table or feed from an export."""
    # A streaming source path must be a directory or a glob; this glob also matches a single file.
    return stream_parquet(spark, export_path(export_dir, f"{{{name}}}"), name)
