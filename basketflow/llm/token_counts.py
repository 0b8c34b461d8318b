"""Token counts of documents without their token ids.

Pieces are counted once per distinct pre-token and looked up for every
occurrence; a document's count is the sum over its pre-tokens. The lookup is a
bounded dictionary in each Python worker rather than a distributed join: a
shuffle of every (document, pre-token) pair would move more than twice the
bytes of the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.pretokens import PieceDictionary


def read_tokenizer(name: str, folder: str | None = None) -> tuple[str, bool]:
    """Content of a tokenizer file, and whether it is byte-level and keeps white space."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    head = content.split('"model"', 1)[0]
    return content, '"ByteLevel"' in head and '"\\\\s+"' not in head


def count_tokens(docs: DataFrame, tokenizer: tuple[str, bool], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each row of ``docs``.

    A null text counts as empty: no bytes, no tokens. Repeated rows and ids
    each keep their own row. Other columns of ``docs`` are ignored.
    """
    content, byte_level = tokenizer

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceDictionary.of(content, byte_level)
        for batch in batches:
            texts = batch.column(1)
            counts = [pa.array(block.offsets[1:] - block.offsets[:-1]) for block in pieces.encode(texts, with_ids=False)]
            n_tokens = pa.chunked_array(counts, pa.int64()).combine_chunks()
            n_bytes = pc.binary_length(texts).cast(pa.int64()).fill_null(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = count_tokens(docs, read_tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
