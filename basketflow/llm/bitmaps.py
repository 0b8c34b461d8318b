"""Bitmaps of fixed size that tell a scan which 64-bit hashes may matter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.wordhash import gram_hashes, within_text, word_blocks, word_hashes

BITMAP_BITS = 23
REPEATED_BITS = 27
BUCKET_RUNS = 1 << 24


def leading_bits_bitmap(hashes: DataFrame) -> np.ndarray:
    """A flag for each value of the leading ``BITMAP_BITS`` bits: whether a hash in the one column has it.

    The result takes 8 MB whatever the number of hashes. With very many hashes
    more flags are set, so a scan lets more pass, but never too little.
    """
    value = F.col(hashes.columns[-1])
    slot = F.shiftrightunsigned(value, 64 - BITMAP_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    table = found.toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    bitmap[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def flagged_rows(batches: Iterator[pa.RecordBatch], packed: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose hash, in the first column, has its flag set in a packed bitmap of leading bits."""
    for batch in batches:
        slot = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
        flags = packed[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1
        yield batch.filter(pa.array(flags == 1))


def repeated_grams_bitmap(texts: DataFrame, once: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """A flag for each value of the leading ``REPEATED_BITS`` bits: whether a run of ``length`` words that several rows hold has it.

    ``texts`` has a hash of each row and its text; rows without a flag in
    ``once`` are left out. Words are compared without ASCII case. Each block of texts sends the hashes
    of its distinct runs, cut to 32 bits after those that name their
    bucket, and sends those that several of its texts hold twice. What reaches a bucket twice is
    repeated. A few more flags may be set, never too few. There are so many
    buckets that each gets about ``BUCKET_RUNS`` of the ``n_words`` runs at most.
    """
    bucket_bits = min(max((n_words // BUCKET_RUNS).bit_length(), 10), REPEATED_BITS - 3)
    buckets, flags = 1 << bucket_bits, 1 << (REPEATED_BITS - bucket_bits)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in flagged_rows(batches, once):
            for words in word_blocks(batch.column(1)):
                inside = np.flatnonzero(within_text(words, length))
                grams = gram_hashes(word_hashes(words, fold_case=True), length)[inside]
                order = np.argsort(grams, kind="stable")
                grams, owner = grams[order], words.owner()[inside][order]
                same = grams[1:] == grams[:-1]
                several = np.unique(grams[1:][same & (owner[1:] != owner[:-1])])
                sent = np.sort(np.concatenate([grams[np.append(True, ~same)[: len(grams)]], several]))
                edges = np.searchsorted(sent >> np.uint64(64 - bucket_bits), np.arange(buckets + 1, dtype=np.uint64))
                cut = (sent >> np.uint64(32 - bucket_bits)).astype(np.uint32)
                offsets = pa.py_buffer((edges * cut.itemsize).astype(np.int32).tobytes())
                packed = pa.Array.from_buffers(pa.binary(), buckets, [None, offsets, pa.py_buffer(cut.tobytes())])
                filled = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), packed.take(pa.array(filled))], ["bucket", "grams"])

    def repeated(table: pa.Table) -> pa.Table:
        grams = np.sort(np.frombuffer(b"".join(table.column("grams").to_pylist()), dtype=np.uint32))
        found = np.zeros(flags, dtype=bool)
        found[grams[1:][grams[1:] == grams[:-1]] >> np.uint32(32 - REPEATED_BITS + bucket_bits)] = True
        return pa.table({"bucket": table.column("bucket")[:1], "flags": pa.array([np.packbits(found).tobytes()], pa.binary())})

    packed = texts.mapInArrow(pack, "bucket int, grams binary")
    table = packed.groupBy("bucket").applyInArrow(repeated, "bucket int, flags binary").toArrow()
    bitmap = np.zeros((buckets, flags), dtype=bool)
    for bucket, found in zip(table.column("bucket").to_pylist(), table.column("flags").to_pylist()):
        bitmap[bucket] = np.unpackbits(np.frombuffer(found, dtype=np.uint8))
    return bitmap.ravel()
