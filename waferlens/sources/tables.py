"""Reading, writing and maintaining the pipeline's tables.

Tables are Parquet datasets addressed by path (or catalog tables addressed by
name). Maintained tables — those a stream keeps current — hold one folder
of changed rows per batch; readers take each key's latest rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"
DELETED_COL = "is_deleted"


def _is_catalog_name(target: str) -> bool:
    return "/" not in target and ":" not in target


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def read_table(spark: SparkSession, source: str, schema: StructType | None = None) -> DataFrame:
    """Snapshot scan of a Parquet path or a catalog table.

    A declared ``schema`` pins column names and types; Parquet still prunes
    columns and pushes filters into the scan.
    """
    if _is_catalog_name(source):
        return spark.read.table(source)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source)


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental scan: only files added since the last committed offset.

    ``source`` is a directory of Parquet files, a single Parquet file (read as
    its directory filtered to that name) or a catalog table.
    """
    if _is_catalog_name(source):
        return spark.readStream.table(source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def materialize(df: DataFrame, target: str, partition_by: Sequence[str] = (), comment: str | None = None,
                path: str | None = None) -> DataFrame:
    """Replace the dataset at ``target`` with ``df`` and return a scan of it.

    ``target`` is a path or a catalog table name (``catalog.schema.table``);
    a catalog table also gets ``comment``, and keeps its files at ``path`` if
    one is given. The stored table does not keep row
    order, so ordered results must be sorted on read.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_catalog_name(target):
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(target)
        if comment is not None:
            text = comment.replace("'", "\\'")
            spark.sql(f"COMMENT ON TABLE {target} IS '{text}'")
        return spark.read.table(target)
    writer.parquet(target)
    return spark.read.parquet(target)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Work tables, stream checkpoints and lineage cuts live below it, never in
    a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{scratch_root(spark)}/waferlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A scan of ``df``, stored in a fresh folder that goes at the end.

    Unlike a persisted one, it is never worked out again when a query reads it
    several times, as unions and joins with itself do.
    """
    folder = new_workspace(df.sparkSession, name)
    try:
        yield materialize(df, folder)
    finally:
        path, fs = _hadoop_path(df.sparkSession, folder)
        fs.delete(path, True)


def null_safe_on(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Join condition on ``key``, NULL equal to NULL."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) for k in key])


def write_changes(updates: DataFrame, path: str, batch_id: int, deletes: DataFrame | None = None) -> None:
    """Store one batch of changes to a maintained table: new rows, and marks for deleted keys.

    Only the batch's own folder is written, so stored rows can't be lost, and
    a replayed batch replaces itself.
    """
    rows = updates.withColumn(DELETED_COL, F.lit(False))
    if deletes is not None:
        rows = rows.unionByName(deletes.withColumn(DELETED_COL, F.lit(True)), allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_current(spark: SparkSession, path: str, key: Sequence[str], schema: StructType, before: int | None = None) -> DataFrame:
    """Current rows of a maintained table: those of each key's latest batch, unless it deleted the key.

    With ``before``, the table is read as it stood before that batch, so that a
    batch which builds on stored rows can be repeated after a crash. A table
    without any such batch is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = StructType(list(schema.fields)).add(DELETED_COL, "boolean").add(BATCH_COL, "long")
    rows = spark.read.schema(stored).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH_COL) < before)
    latest = rows.groupBy(*key).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return (rows.join(latest, null_safe_on(rows, latest, [*key, BATCH_COL]), "left_semi")
            .where(~F.col(DELETED_COL)).drop(DELETED_COL, BATCH_COL))


#: The batch that holds folded rows. Streams and merges count from 0, so a repeated batch still comes after it.
FOLDED_BATCH = -1


def fold_changes(spark: SparkSession, path: str, to: str, key: Sequence[str], schema: StructType) -> None:
    """Store the current rows of the maintained table at ``path`` as a single batch of a new table at ``to``.

    Nothing may write to ``path`` meanwhile. Its files stay as they are, so
    readers keep using it until this function has returned; an interrupted run
    is simply repeated. Writers then go on at ``to`` with their next batch.
    """
    write_changes(read_current(spark, path, key, schema), to, FOLDED_BATCH)
