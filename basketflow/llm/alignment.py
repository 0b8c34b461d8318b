"""Aligning the tokens of two tokenizers, text by text.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, the two id lists can be cut as well, which gives groups such as
``a1,a2|b1``: these tokens of one side stand for those of the other. Within a
group, tokens are linked if their bytes overlap.

Neither tokenizer has a token that goes on from a word into the space after it.
Words can therefore be aligned by themselves, and each worker aligns a word
once and remembers its groups and links, up to a set number of words.

How well a link fits is told by the corpus: a pair of ids that many documents
link is the usual translation of one into the other.

The second tokenizer puts a space before a text, so the first one gets the text
with that space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.pretokens import WIDE_SPACE, ragged
from basketflow.llm.storing import stored
from basketflow.llm.token_counts import read_tokenizer
from basketflow.llm.wordhash import WHITE_SPACE, Words, span_hashes, word_blocks

WORD_SPACE = "▁"
ID_BITS = 20
JOINED_STRETCHES = 256
KNOWN_STRETCHES = 1 << 20
KNOWN_BYTES = 128 << 20


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes follow
    from U+0100 on in ascending order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Side:
    """One tokenizer's ids of some texts, with the byte at which each token ends."""

    def __init__(self, ids: list[list[int]], pieces: list[bytes], texts: list[str]):
        found = [[pieces[i] for i in own] for own in ids]
        self.same = np.array([b"".join(own) == text.encode() for own, text in zip(found, texts)], dtype=bool)
        self.counts = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, int(self.counts.sum()))
        self.sizes = np.fromiter(map(len, chain.from_iterable(found)), np.int64, len(self.ids))

    def keep(self, texts: np.ndarray) -> None:
        """Leave tokens to the texts flagged in ``texts`` only."""
        kept = np.repeat(texts, self.counts)
        self.ids, self.ends = self.ids[kept], np.cumsum(self.sizes[kept])


def common_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each byte at which both have a token's end."""
    index_a = dict(zip(a.tolist(), range(1, len(a) + 1)))
    index_b = dict(zip(b.tolist(), range(1, len(b) + 1)))
    common = sorted(index_a.keys() & index_b.keys())
    cuts = ([index[end] for end in common] for index in (index_a, index_b))
    return tuple(np.fromiter(cut, np.int64, len(common)) for cut in cuts)


def expand_links(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked tokens of both sides, group by group.

    A group of p and q tokens has p + q - 1 links: the first tokens are linked,
    and every end within the group moves one side on to its next token.
    """
    inner_a, inner_b = np.ones(len(a), bool), np.ones(len(b), bool)
    inner_a[cut_a - 1] = inner_b[cut_b - 1] = False
    stops = np.concatenate([a[inner_a], b[inner_b], a[cut_a - 1]])
    stops.sort()
    return np.searchsorted(a, stops), np.searchsorted(b, stops)


def groups_text(a: Side, b: Side, cut_a: np.ndarray, cut_b: np.ndarray, numbers: list[bytes]) -> np.ndarray:
    """The bytes of ``a1,a2|b1;a3|b2,b3;``: ids in decimal, a mark after each."""
    sizes_a, sizes_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
    group_a, group_b = np.repeat(np.arange(len(cut_a)), sizes_a), np.repeat(np.arange(len(cut_b)), sizes_b)
    place_a = np.arange(len(a.ids)) + (cut_b - sizes_b)[group_a]
    place_b = np.arange(len(b.ids)) + cut_a[group_b]
    marks = np.full(len(a.ids) + len(b.ids), ord(","), dtype=np.uint8)
    marks[place_a[cut_a - 1]] = ord("|")
    marks[place_b[cut_b - 1]] = ord(";")
    ids = np.empty(len(marks), dtype=np.int64)
    ids[place_a], ids[place_b] = a.ids, b.ids
    text = np.frombuffer(b"".join([numbers[i] for i in ids.tolist()]), dtype=np.uint8).copy()
    text[text == ord(",")] = marks
    return text


def grown(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for at least ``size`` of them."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(2 * size - len(values), dtype=values.dtype)])


class Pool:
    """An array that grows at its end, cut into one part for each stretch."""

    def __init__(self, dtype: type):
        self.values, self.ends, self.parts = np.zeros(1 << 20, dtype=dtype), np.zeros(1 << 16, dtype=np.int64), 0

    def extend(self, values: np.ndarray, counts: np.ndarray) -> None:
        used, parts = self.ends[self.parts], self.parts + len(counts)
        self.values, self.ends = grown(self.values, used + len(values)), grown(self.ends, parts + 1)
        self.values[used : used + len(values)] = values
        self.ends[self.parts + 1 : parts + 1] = used + np.cumsum(counts)
        self.parts = parts

    def of(self, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts of ``stretches`` one after the other, and their lengths."""
        starts = self.ends[stretches]
        counts = self.ends[stretches + 1] - starts
        return ragged(self.values, starts, counts), counts


class StretchAligner:
    """Aligns texts by their stretches, each a run of spaces with what follows up to the next one."""

    _open: dict = {}

    def __init__(self, first_json: str, second_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(first_json), SentencePieceProcessor(model_proto=second_model)
        self.first.encode_special_tokens = True
        byte_of = byte_alphabet()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_pieces = [b""] * self.first.get_vocab_size()
        for piece, number in vocabulary.items():
            self.first_pieces[number] = bytes(byte_of[c] for c in piece)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_pieces = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(WORD_SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.numbers = [b"%d," % i for i in range(max(len(self.first_pieces), len(self.second_pieces)))]
        self.forget()

    @classmethod
    def of(cls, first_json: str, second_model: bytes) -> StretchAligner:
        """The process's aligner for these tokenizers, made at first use."""
        key = (first_json, second_model)
        if key not in cls._open:
            cls._open[key] = cls(*key)
        return cls._open[key]

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.texts, self.links, self.counts = Pool(np.uint8), Pool(np.int64), Pool(np.int32)

    def spans(self, words: Words, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches of a block; texts flagged in ``whole`` are one stretch each."""
        cut = np.zeros(len(words.data) + 1, dtype=bool)
        cut[1:-1] = (words.data[1:] == 0x20) & ~WHITE_SPACE[words.data[:-1]]
        for i in np.flatnonzero(whole).tolist():
            cut[words.text_offsets[i] : words.text_offsets[i + 1]] = False
        cut[words.text_offsets] = True
        edges = np.flatnonzero(cut)
        return edges[:-1], edges[1:]

    def numbers_of(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each stretch in the pools, new ones aligned first."""
        keys, first, which = np.unique(span_hashes(words, starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) + len(keys) > KNOWN_STRETCHES or len(self.texts.values) > KNOWN_BYTES:
            self.forget()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            data, at = words.data.tobytes(), first[new]
            self._learn([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            self.known.update(zip([keys[i] for i in new], range(len(self.known), len(self.known) + len(new))))
        return np.array([self.known[key] for key in keys], dtype=np.int64)[which]

    def _learn(self, stretches: list[bytes]) -> None:
        """Align new stretches, many at a time as one text.

        A text that a tokenizer changes is tried again stretch by stretch, so
        that only the changed ones are left without tokens.
        """
        texts = [stretch.decode() for stretch in stretches]
        last = np.array([text[-1].isspace() for text in texts])
        alone = np.zeros(len(texts), dtype=bool)
        lone_space = [self.second.piece_to_id(WORD_SPACE)]
        while True:
            begins = np.arange(len(texts)) % JOINED_STRETCHES == 0
            begins[1:] |= last[:-1] | alone[1:] | alone[:-1]
            starts = np.append(np.flatnonzero(begins), len(texts))
            joined = ["".join(texts[i:j]) for i, j in pairwise(starts.tolist())]
            a = Side([x.ids for x in self.first.encode_batch_fast(joined, add_special_tokens=False)], self.first_pieces, joined)
            second = self.second.encode([text[1:] for text in joined], num_threads=1)
            b = Side([ids or lone_space for ids in second], self.second_pieces, joined)
            same, sizes = a.same & b.same, np.diff(starts)
            changed = ~same & (sizes > 1)
            if not changed.any():
                break
            alone |= np.repeat(changed, sizes)
        a.keep(same)
        b.keep(same)
        same = np.repeat(same, sizes)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, stretches), np.int64, len(stretches)) * same)])
        cut_a, cut_b = common_cuts(a.ends, b.ends)
        link_a, link_b = expand_links(a.ends, b.ends, cut_a, cut_b)
        before_a, before_b = (np.searchsorted(side.ends, ends, side="right") for side in (a, b))
        groups = np.searchsorted(cut_a, before_a, side="right")
        links = np.diff(np.searchsorted(link_a, before_a))
        marked = groups_text(a, b, cut_a, cut_b, self.numbers)
        stops = np.concatenate([[0], np.flatnonzero(marked == ord(";")) + 1])[groups]
        self.texts.extend(marked, np.diff(stops))
        self.links.extend((a.ids[link_a] << ID_BITS) + b.ids[link_b], links)
        counts = [np.diff(before_a), np.diff(before_b), np.diff(groups), links, ~same]
        self.counts.extend(np.stack(counts, axis=1).ravel(), np.full(len(same), len(counts)))

    def align(self, spaced: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        """Blocks of rows with their columns of ``align_texts`` from ``n_a`` on, for texts with a space before them."""
        apart = pc.match_substring_regex(spaced, WIDE_SPACE).to_numpy(zero_copy_only=False)
        for words in word_blocks(spaced):
            starts, ends = self.spans(words, apart[words.rows])
            stretches = self.numbers_of(words, starts, ends)
            first = np.searchsorted(starts, words.text_offsets)
            n = len(first) - 1
            counts = self.counts.of(stretches)[0].reshape(-1, 5)
            sums = np.diff(np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(counts, axis=0, dtype=np.int64)])[first], axis=0)
            none = (sums[:, 4] > 0) | (np.diff(words.text_offsets) < 2)
            sums[none] = 0
            stretches = stretches[~np.repeat(none, np.diff(first))]
            owner = np.repeat(np.arange(n), np.diff(first) * ~none)
            yield words.rows, [*map(pa.array, sums.T[:4]), self._groups(stretches, owner, n), *self._pairs(stretches, owner, n)]

    def _groups(self, stretches: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
        marked, counts = self.texts.of(stretches)
        stops = np.concatenate([[0], np.cumsum(np.bincount(owner, counts, n))]).astype(np.int64)
        last = np.zeros(len(marked), dtype=bool)
        last[stops[1:][np.diff(stops) > 0] - 1] = True
        stops -= np.concatenate([[0], np.cumsum(np.diff(stops) > 0)])
        buffers = [None, pa.py_buffer(stops.tobytes()), pa.py_buffer(marked[~last].tobytes())]
        return pa.Array.from_buffers(pa.large_string(), n, buffers).cast(pa.string())

    def _pairs(self, stretches: np.ndarray, owner: np.ndarray, n: int) -> list[pa.Array]:
        """Distinct pairs of each text and how often they occur."""
        links, counts = self.links.of(stretches)
        span = 1 << 2 * ID_BITS
        both = np.repeat(owner, counts) * span + links
        both.sort()
        new = np.flatnonzero(np.diff(both, prepend=-1))
        times = np.diff(np.append(new, len(both))).astype(np.int32)
        offsets = pa.array(np.searchsorted(both[new], np.arange(n + 1) * span).astype(np.int32))
        return [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (both[new] % span, times)]


def align_texts(docs: DataFrame, first_json: str, second_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of the tokens of every text.

    Columns: ``id_col``; ``row``, a number of the row; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``groups`` as text; ``pairs``, the distinct
    linked pairs of ids, each as ``a * 2^20 + b``; and ``times``, how often the
    text links each of them.

    A null or empty text has no tokens, nor has one that a tokenizer changes
    (its tokens would not cover the same bytes). Repeated rows each give a row,
    no rows give none; other columns of ``docs`` are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = StretchAligner.of(first_json, second_model)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            spaced = pc.fill_null(pc.binary_join_element_wise("", batch.column(1), " "), "")
            for rows, columns in aligner.align(spaced):
                own = pa.array(np.arange(row + rows.start, row + rows.stop))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], own, *columns], names)
            row += len(spaced)

    names = ["id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"""id {rows.schema["id"].dataType.simpleString()}, row bigint, n_a bigint, n_b bigint, n_groups bigint,
        n_links bigint, groups string, pairs array<bigint>, times array<int>"""
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids: ``documents`` that link it, and ``best``, whether no other pair of its first id has more."""
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    pairs = stored(pairs, "token-pairs")
    first_id = F.shiftright("pair", ID_BITS)
    highest = pairs.groupBy(first_id.alias("first_id")).agg(F.max("documents").alias("most"))
    joined = pairs.withColumn("first_id", first_id).join(highest, "first_id")
    return stored(joined.select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-pair-ranks")


def score_alignments(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the usual ones of their first id, and ``count_sum``, the documents of all links added up.

    The number of pairs grows with the corpus, so they are never broadcast.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    ranked = links.join(pair_documents(aligned).hint("shuffle_hash"), "pair")
    sums = ranked.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])


def read_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer align in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_texts(docs, read_tokenizer("byte_bpe_50k.json")[0], read_model("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    kept = stored(aligned.select("doc_id", "row", *counts, "pairs", "times", digest), "alignments")
    return score_alignments(kept).select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")
