"""Catalog tables: database selection, full replacement and scans.

Every layer table is rebuilt in full on each run. ``replace_table`` writes a
new version of a table into a folder of its own and then points the table at
it, in one step while its columns stay the same, so readers always find a
whole table. Versions that other queries may still read stay in place for
``KEEP_SECONDS`` and are then removed by the process that wrote them. What a
process leaves behind when it ends is for the owner of the storage to remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.sources.files import data_files, remove_own

KEEP_SECONDS = 24 * 3600

_pointing = Lock()
_current: dict[str, str] = {}
_replaced: dict[str, list[tuple[float, str]]] = {}


def use_database(spark: SparkSession, name: str) -> None:
    """Create database ``name`` if it is missing and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    spark.catalog.setCurrentDatabase(name)


def qualified(name: str, database: str | None = None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def table_location(spark: SparkSession, name: str, database: str | None = None) -> str:
    """Folder that holds table ``name`` in ``database`` (the current one by default)."""
    db = database or spark.catalog.currentDatabase()
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    return f"{root}/{name}"


def replace_table(df: DataFrame, name: str, database: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new version of table ``name``; return that version.

    The result reads this version even after the table has moved on to a later
    one. Of several jobs that replace a table at the same time, the last one
    to finish decides what the table shows.
    """
    spark = df.sparkSession
    folder = table_location(spark, name, database)
    location = f"{folder}/version-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(location)
    stored = spark.read.schema(df.schema).parquet(location)
    with _pointing:
        _point_table(spark, f"{database}.{name}" if database else name, qualified(name, database), stored, location, partition_by)
        _retire_versions(spark, folder, location)
    return stored


def overwrite_partitions(df: DataFrame, name: str, partition_by: str, database: str | None = None) -> None:
    """Replace only those partitions of the version that this process stored last of which ``df`` has rows."""
    location = _current[table_location(df.sparkSession, name, database)]
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(location)
    _sync_partitions(df.sparkSession, qualified(name, database))


def drop_partition(spark: SparkSession, name: str, partition_by: str, value: object, database: str | None = None) -> None:
    """Remove a partition from the version of a table that this process stored last."""
    location = _current[table_location(spark, name, database)]
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    remove_own(spark, f"{location}/{partition_by}={folder}")
    _sync_partitions(spark, qualified(name, database))


def _sync_partitions(spark: SparkSession, quoted: str) -> None:
    """Let the catalog know which partitions a table has."""
    spark.sql(f"MSCK REPAIR TABLE {quoted} SYNC PARTITIONS")


def _point_table(spark: SparkSession, name: str, quoted: str, stored: DataFrame, location: str, partition_by: Sequence[str]) -> None:
    """Let a table show ``location``. Only new columns, or partitions that the catalog lists, need a table of their own."""
    if spark.catalog.tableExists(name):
        if not partition_by and _columns(spark.table(quoted)) == _columns(stored):
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            return
        spark.sql(f"DROP TABLE {quoted}")
    if partition_by:
        # With its columns given, the table is there without a look into every partition.
        columns = ", ".join(f"`{column}` {kind}" for column, kind in _columns(stored))
        spark.sql(f"CREATE TABLE {quoted} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
        _sync_partitions(spark, quoted)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema]


def _retire_versions(spark: SparkSession, folder: str, location: str) -> None:
    """Remove the versions in ``folder`` that this process wrote and replaced long enough ago."""
    replaced, now = _replaced.setdefault(folder, []), monotonic()
    if folder in _current:
        replaced.append((now, _current[folder]))
    _current[folder] = location
    while replaced and now - replaced[0][0] >= KEEP_SECONDS:
        remove_own(spark, replaced.pop(0)[1])


def remove_earlier_versions(spark: SparkSession, name: str, database: str | None = None) -> list[str]:
    """Remove now what this process wrote of a table before the version it stored last; return what others wrote.

    The folders returned are for the owner of the storage to remove. Queries
    that still read a removed version fail.
    """
    folder = table_location(spark, name, database)
    with _pointing:
        replaced = _replaced.get(folder, [])
        while replaced:
            remove_own(spark, replaced[-1][1])
            replaced.pop()
        return [f"{folder}/{version}" for version in data_files(spark, folder) if f"{folder}/{version}" != _current[folder]]


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a whole stored table."""
    return spark.table(qualified(name, database))


def preview(df: DataFrame, table_name: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table as text, numbered from 1; all rows if it has fewer."""
    fields = F.array(*(F.col(c).cast("string") for c in df.columns))
    shown = df.limit(n).agg(F.collect_list(fields).alias("rows"))
    numbered = shown.select(F.posexplode("rows").alias("place", "fields"))
    return numbered.select(F.lit(table_name).alias("table_name"), (F.col("place") + 1).alias("row_no"), "fields")
