"""What makes two rows the same document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAG_BITS = 23


def document_key() -> Column:
    """A value that rows share if both ``doc_id`` and ``text`` are equal, nulls included.

    It is never null itself. Keys are in the order of their ids, null ids last.
    """
    text = [F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit("again"), "text").alias("second_hash")]
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *text)


def flagged_documents(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose key is surely not in the one column of ``keys``, and the rest.

    Each key sets one of ``2 ** FLAG_BITS`` flags. They take 2 MB at most, so
    every task can have them, and texts need not be sent to their keys. With
    very many keys more rows are in the rest.
    """
    slot = F.shiftrightunsigned(F.xxhash64(keys.columns[0]), 64 - FLAG_BITS)
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    flags = keys.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_place")).agg(F.bit_or(bit).alias("_flags"))
    placed = docs.withColumn("_slot", F.shiftrightunsigned(F.xxhash64(document_key()), 64 - FLAG_BITS))
    placed = placed.join(F.broadcast(flags), F.shiftright("_slot", 6) == F.col("_place"), "left")
    is_set = F.coalesce(F.getbit("_flags", F.col("_slot").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return placed.where(~is_set).select(docs.columns), placed.where(is_set).select(docs.columns)


def without_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key isn't in the one column of ``keys``."""
    others, possible = flagged_documents(docs, keys)
    return others.unionByName(possible.join(keys.toDF("_document_key"), document_key() == F.col("_document_key"), "left_anti"))


def one_of_each(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key in the one column of ``keys``."""
    possible = flagged_documents(docs, keys)[1].withColumn("_document_key", document_key())
    found = possible.join(keys.toDF("_document_key"), "_document_key", "left_semi")
    return found.dropDuplicates(["_document_key"]).select(docs.columns)
