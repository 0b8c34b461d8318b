"""Token ids as Parquet files that can be read selectively.

Documents are encoded in ascending id order, each followed by an end id, into
files of one row per document:

==========  =====================================================
shard       number of the file's part of the id range, ascending
offset      ids in the shard before this document
n_tokens    ids of the document, its end id included
ids         the ids, as a list of 32-bit integers
==========  =====================================================

and the document id itself. Ids are dictionary-encoded (a vocabulary fits one
dictionary page) and counts and offsets delta-encoded. Rows are sorted, row
groups and pages have a set size, and the page index lets a reader fetch one
range of documents, or only the counts, without touching the other pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.pretokens import PieceDictionary
from basketflow.llm.storing import stored
from basketflow.llm.token_counts import read_tokenizer
from basketflow.sources.locations import work_dir

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: tuple[str, bool], end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each and write the ids to ``path``.

    A null text counts as empty and has the end id only. Rows that share an id
    all appear, next to each other; null ids come first. Other columns of
    ``docs`` are ignored.
    """
    content, byte_level = tokenizer

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceDictionary.of(content, byte_level)
        shard, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in pieces.encode(batch.column(1)):
                n = len(block.offsets) - 1
                stops = block.offsets + np.arange(n + 1)
                ids = np.insert(block.ids, block.offsets[1:], end_id)
                arrays = [
                    batch.column(0)[block.rows],
                    pa.array(np.full(n, shard, dtype=np.int32)),
                    pa.array(written + stops[:-1]),
                    pa.array(np.diff(stops)),
                    pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(ids)),
                ]
                written += int(stops[-1])
                yield pa.RecordBatch.from_arrays(arrays, ["id", "shard", "offset", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]
    id_type = rows.schema["id"].dataType.simpleString()
    encoded = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(encode, f"id {id_type}, shard int, offset bigint, n_tokens bigint, ids array<int>")
    )
    encoded.withColumnRenamed("id", id_col).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of token files: id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    files = spark.read.parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "shard-starts")
    return files.join(bases, "shard").select(id_col, (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of ``ids``."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            offsets = lists.offsets.to_pylist()
            ids = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets, offsets[1:])]
            kept = batch.drop_columns(["ids"])
            yield kept.append_column("ids_crc32", pa.array(sums, pa.int64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(checksum, f"{schema}, ids_crc32 bigint")


def token_file_index(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and list what they hold, a row per document."""
    path = work_dir(spark, "token_files", uuid4().hex)
    write_token_files(docs, path, read_tokenizer("byte_bpe_50k.json"), end_id=2)
    return with_checksums(read_token_files(spark, path))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents: each document's place, length and checksum, read back from the files."""
    return token_file_index(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
