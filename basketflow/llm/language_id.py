"""Language identification with a bit-sliced Bloom filter of n-grams.

Each slot of the filter holds one bit per language, so one lookup returns all
languages that contain an n-gram. A text's n-grams are looked up in all
languages at once; the hits of each language, less those that its share of set
bits gives by chance, decide.

An n-gram is four bytes of lower-cased text in which every run of ASCII
characters other than letters counts as one space. It belongs to each language
in which it is about as frequent as where it is most frequent, so that foreign
passages in a language's documents don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.storing import stored
from basketflow.llm.wordhash import FOLD_CASE, mix, word_blocks

GRAM_BYTES = 4
SLOT_BITS = 20
HASHES = 2
DOCS_PER_LANGUAGE = 2000
MIN_RELATIVE_RATE = 0.25
UNKNOWN = "und"

_CODES = np.array([b if b >= 128 or chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint8)[FOLD_CASE]


def _grams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, n-grams and where each text's n-grams begin, block by block."""
    for block in word_blocks(texts):
        data = _CODES[block.data]
        kept = np.ones(len(data), dtype=bool)
        kept[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        borders = block.text_offsets[:-1]
        kept[borders[borders < len(data)]] = True
        offsets = np.concatenate([[0], np.cumsum(kept)])[block.text_offsets]
        data = data[kept].astype(np.uint32)
        grams = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), dtype=np.uint32)
        for i in range(GRAM_BYTES):
            grams = (grams << np.uint32(8)) | data[i : i + len(grams)]
        first = offsets[:-1]
        sizes = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
        inside = np.zeros(len(grams) + 1, dtype=np.int64)
        np.add.at(inside, first[sizes > 0], 1)
        np.add.at(inside, (first + sizes)[sizes > 0], -1)
        yield block.rows, grams[np.cumsum(inside)[:-1] > 0], np.concatenate([[0], np.cumsum(sizes)])


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The filter slots of n-grams, one array for each hash function."""
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((hashes >> np.uint64(SLOT_BITS * i)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


def training_sample(labelled: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` rows of each language, or all it has, chosen by a hash of the text."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("rows")), "language-sizes")
    place = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1 << 40)) / float(1 << 40)
    return labelled.join(sizes, "lang").where(place < per_language / F.col("rows")).select("lang", "text")


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, most frequent first, and the filter: for each slot and 64 languages, a bit per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0)
            for name in pc.unique(names):
                for _, grams, _ in _grams(batch.column(1).filter(pc.equal(names, name))):
                    found, times = np.unique(grams, return_counts=True)
                    arrays = [pa.array([name.as_py()] * len(found)), pa.array(found.astype(np.int64)), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(arrays, ["lang", "gram", "times"])

    counts = training_sample(labelled).mapInArrow(count, "lang string, gram bigint, times bigint")
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("times").alias("times")), "language-grams")
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("times").alias("total")).collect()}
    languages = sorted(totals, key=lambda name: (-totals[name], name))
    filters = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    if not languages:
        return languages, filters
    names = F.array(*map(F.lit, languages))
    total = F.element_at(F.array(*(F.lit(float(totals[name])) for name in languages)), F.array_position(names, F.col("lang")).cast("int"))
    rates = counts.where("times > 1").select((F.array_position(names, F.col("lang")) - 1).alias("language"), "gram", (F.col("times") / total).alias("rate"))
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    members = rates.join(highest, "gram").where(F.col("rate") >= MIN_RELATIVE_RATE * F.col("highest")).select("language", "gram")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(0).to_numpy()
            bits = (np.uint64(1) << (language % 64).astype(np.uint64)).view(np.int64)
            for slots in _slots(batch.column(1).to_numpy()):
                yield pa.RecordBatch.from_arrays([pa.array(language // 64), pa.array(slots), pa.array(bits)], ["part", "slot", "bits"])

    placed = members.mapInArrow(place, "part bigint, slot bigint, bits bigint")
    found = placed.groupBy("part", "slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    part, slot, bits = (found.column(i).to_numpy() for i in range(3))
    filters[slot, part] = bits.view(np.uint64)
    return languages, filters


def predict_languages(docs: DataFrame, languages: list[str], filters: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the text's n-grams that the language explains.

    A null text, and one without a letter, is ``und`` with score 0, as is every
    text if no language was learned. Ties go to the more frequent language.
    """
    shifts = [(i // 64, np.uint64(i % 64)) for i in range(len(languages))]
    by_chance = np.array([np.mean((filters[:, part] >> bit) & np.uint64(1)) for part, bit in shifts]) ** HASHES

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(1)
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            for rows, grams, offsets in _grams(texts):
                slots = _slots(grams)
                found = filters[slots[0]]
                for other in slots[1:]:
                    found &= filters[other]
                sizes = np.diff(offsets)
                explained = np.zeros((len(sizes), max(len(languages), 1)))
                for i, (part, bit) in enumerate(shifts):
                    hits = np.concatenate([[0], np.cumsum((found[:, part] >> bit) & np.uint64(1), dtype=np.int64)])
                    share = np.diff(hits[offsets]) / np.maximum(sizes, 1)
                    explained[:, i] = (share - by_chance[i]) / max(1 - by_chance[i], 1e-9)
                known = lettered[rows] & bool(languages)
                best = np.where(known, explained.argmax(axis=1), len(languages))
                score = np.where(known, explained.max(axis=1).clip(0, 1), 0.0)
                arrays = [batch.column(0)[rows], pa.array(names[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    predicted = predict_languages(docs, *learn_languages(docs.where(~held_out(F.col("doc_id")))))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
