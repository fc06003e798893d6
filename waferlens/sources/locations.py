"""Where the input tables of a deployment live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waferlens.schemas import TABLE_SCHEMAS
from waferlens.sources.tables import read_stream, read_table


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of an input table with its declared schema."""
    return read_table(spark, table_path(base_dir, name), TABLE_SCHEMAS.get(name))


def load_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental scan of an input table with its declared schema."""
    return read_stream(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)
