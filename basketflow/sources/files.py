"""Small files and folders in shared storage, through the file systems that Spark itself uses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.locations import work_dir


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(_path(spark, path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    _file_system(spark, path).delete(_path(spark, path), True)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in ``folder``, sorted."""
    names = (status.getPath().getName() for status in _file_system(spark, folder).listStatus(_path(spark, folder)))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` at ``path`` in one step: readers find the earlier content or the new one, never a part."""
    jvm = spark._jvm
    draft = f"{path}.{uuid4().hex}"
    stream = _file_system(spark, draft).create(_path(spark, draft))
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = _file_system(spark, path).makeQualified(_path(spark, path))
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(context.makeQualified(_path(spark, draft)), target, options)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(row.value for row in spark.read.text(path).collect())


@contextmanager
def stored_copy(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` computed once into a new shared folder and read back; the folder goes when the block ends."""
    spark = df.sparkSession
    path = work_dir(spark, "copies", f"{name}-{uuid4().hex}")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own(spark, path)
