"""Benchmark decontamination by greedy string tiling.

A document is contaminated if tiles cover enough of a test item: tiles are
passages of at least ``MIN_TILE`` words that document and item share, longest
first, none overlapping another in either text. Their order doesn't matter, so
reordered passages count in full.

Words are compared without case and punctuation. Every tile consists of seeds,
runs of ``MIN_TILE`` words that also occur in some item:

1. A bitmap of all item seeds, of fixed size, tells which parts of a document
   can hold tiles. Only those parts leave the scan, so a clean document costs
   no shuffle. The bitmap may let other parts pass, but never holds one back.
2. Equal parts of different documents are one passage from here on.
3. Passages join the items that share a seed with them, and each pair is tiled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.bitmaps import BITMAP_BITS, leading_bits_bitmap
from basketflow.llm.identity import document_key, without_documents
from basketflow.llm.storing import stored
from basketflow.llm.wordhash import PUNCTUATION, gram_hashes, within_text, word_blocks, word_hashes

MIN_TILE = 5
MIN_COVERAGE = 0.5


def _item_words(items: DataFrame, length: int) -> DataFrame:
    """``item_id``, ``item_words`` (hashes) and ``seeds`` of each test item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), PUNCTUATION):
                hashes = word_hashes(words, fold_case=True).view(np.int64)
                grams = gram_hashes(hashes.view(np.uint64), length).view(np.int64)
                offsets = words.word_offsets
                seeds = [grams[a : max(a, b - length + 1)] for a, b in zip(offsets, offsets[1:])]
                own = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes))
                arrays = [batch.column(0)[words.rows], own, pa.array(seeds, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["item_id", "item_words", "seeds"])

    rows = items.select("item_id", "text")
    id_type = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(split, f"item_id {id_type}, item_words array<bigint>, seeds array<bigint>")


def _shared_passages(docs: DataFrame, bitmap: np.ndarray, length: int) -> DataFrame:
    """``doc_id`` and ``passages`` of documents that may share seeds: word hashes, a 0 after each passage."""
    packed = np.packbits(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).view(bool)
        for batch in batches:
            for words in word_blocks(batch.column(1), PUNCTUATION):
                hashes = word_hashes(words, fold_case=True)
                grams = gram_hashes(hashes, length)
                hits = np.flatnonzero(known[grams >> np.uint64(64 - BITMAP_BITS)] & within_text(words, length))
                if not len(hits):
                    continue
                owner = np.searchsorted(words.word_offsets, hits, side="right") - 1
                new = np.ones(len(hits), dtype=bool)
                new[1:] = (np.diff(hits) > length) | (np.diff(owner) > 0)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(hits)) - 1
                texts: dict[int, list[np.ndarray]] = {}
                for a, b in zip(first.tolist(), last.tolist()):
                    passage = hashes[hits[a] : hits[b] + length].view(np.int64)
                    texts.setdefault(int(owner[a]), []).extend([passage, np.zeros(1, np.int64)])
                ids = batch.column(0)[words.rows].take(pa.array(list(texts)))
                found = pa.array([np.concatenate(p) for p in texts.values()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, found], ["doc_id", "passages"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, passages array<bigint>")


def tile(text: list[int], item: list[int], length: int = MIN_TILE) -> int:
    """Words of ``item`` that tiles of at least ``length`` words cover; a 0 in ``text`` matches nothing.

    Each round finds the longest match among unmarked words, by halving the
    range of lengths that still match, and marks all tiles of that length.
    """
    free_text, free_item = [w != 0 for w in text], [True] * len(item)
    longest, covered = min(len(text), len(item)), 0
    while True:
        found: list[tuple[int, int]] = []
        low, high = length, longest
        while low <= high:
            middle = (low + high) // 2
            matches = _matches(text, free_text, item, free_item, middle)
            if matches:
                found, longest, low = matches, middle, middle + 1
            else:
                high = middle - 1
        if not found:
            return covered
        for i, j in found:
            if all(free_text[i : i + longest]) and all(free_item[j : j + longest]):
                free_text[i : i + longest] = free_item[j : j + longest] = [False] * longest
                covered += longest


def _matches(text: list[int], free_text: list[bool], item: list[int], free_item: list[bool], size: int) -> list[tuple[int, int]]:
    """Starts in text and item of unmarked runs of ``size`` words that are equal."""
    starts: dict[int, list[int]] = {}
    for j, key in _rolling(item, free_item, size):
        starts.setdefault(key, []).append(j)
    found = [(i, j) for i, key in _rolling(text, free_text, size) for j in starts.get(key, ())]
    return [(i, j) for i, j in found if text[i : i + size] == item[j : j + size]]


def _rolling(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Start and Karp-Rabin hash of each run of ``size`` free words."""
    modulus, base = (1 << 61) - 1, 1_000_003
    drop = pow(base, size, modulus)
    value = run = 0
    for i, word in enumerate(words):
        value, run = (value * base + word) % modulus, run + 1
        if not free[i]:
            value = run = 0
        elif run > size:
            value = (value - words[i - size] * drop) % modulus
        if run >= size:
            yield i - size + 1, value


def contaminated_documents(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE, length: int = MIN_TILE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` for each document that holds at least ``min_coverage`` of an item.

    Null texts hold nothing. Items with fewer than ``length`` words can't be
    found. Repeated documents and items each give their own rows.
    """
    tests = stored(_item_words(items, length), "benchmark-words")
    seeds = tests.select("item_id", F.explode("seeds").alias("seed"))
    found = stored(_shared_passages(docs, leading_bits_bitmap(seeds), length), "shared-passages")
    found = found.withColumn("passage_id", F.xxhash64("passages"))
    passages = found.groupBy("passage_id").agg(F.first("passages").alias("passages"))
    passages = stored(passages, "distinct-passages")

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passage_id, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = words.values.to_numpy().view(np.uint64)
                own = np.unique(gram_hashes(hashes, length).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), passage_id)), pa.array(own)], ["passage_id", "seed"])

    passage_seeds = passages.select("passage_id", "passages").mapInArrow(seeds_of, "passage_id bigint, seed bigint")
    pairs = passage_seeds.join(seeds, "seed").select("passage_id", "item_id").distinct()
    pairs = pairs.join(tests.select("item_id", "item_words"), "item_id").join(passages, "passage_id")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, tests = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            shares = [tile(text, item, length) / max(len(item), 1) for text, item in zip(texts, tests)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shares)], ["passage_id", "item_id", "coverage"])

    id_type = tests.schema["item_id"].dataType.simpleString()
    covered = pairs.select("passage_id", "item_id", "passages", "item_words").mapInArrow(
        cover, f"passage_id bigint, item_id {id_type}, coverage double"
    )
    covered = stored(covered.where(F.col("coverage") >= min_coverage), "covered-items")
    return found.select("doc_id", "passage_id").join(covered, "passage_id").select("doc_id", "item_id", "coverage")


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item. Rows decide by their text, whatever other rows share their id."""
    found = contaminated_documents(docs.select(document_key().alias("doc_id"), "text"), items)
    return without_documents(docs, stored(found.select("doc_id").distinct(), "contaminated"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items: the items, and how much of the best-covered one they hold."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    pairs = contaminated_documents(docs, items)
    return pairs.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
