"""Token ids of whole texts from a dictionary of pre-tokens.

A tokenizer splits a text into pre-tokens before it merges pieces, and no
piece crosses a pre-token. ``PieceDictionary`` encodes every distinct stretch
of a text once with the tokenizers library and looks it up from then on. Most
words of a corpus repeat, so this costs a small part of encoding each text.

The dictionary has a fixed number of slots: a new stretch takes the place of
an older one with the same slot, which is encoded again if it returns. Memory
is therefore bounded whatever the corpus holds.

Texts that contain a special token's string, or white space beyond ASCII
(which pre-tokenizers may join with its neighbours), are encoded whole.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.wordhash import Words, span_hashes, word_blocks

SLOT_BITS = 22
POOL_IDS = 16 << 20
JOINED_STRETCHES = 256
WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


@dataclass
class Encoded:
    """Ids of some texts one after the other; ``offsets`` delimits the texts."""

    rows: slice
    ids: np.ndarray
    offsets: np.ndarray


def word_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Stretches for tokenizers that drop white space: the words themselves."""
    return words.starts, words.ends


def byte_level_spans(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Stretches for byte-level tokenizers, which together make up the text.

    A space just before a word belongs to the word. Before a word, the last
    byte of a run of white space stands apart from the rest of the run; at the
    end of a text the run stays whole.
    """
    starts, offsets = words.starts, words.text_offsets
    first_in_text = np.isin(starts, offsets)
    after_space = starts[~first_in_text]
    cuts = [offsets[:-1], words.ends, after_space - 1]
    cuts += [starts[first_in_text], after_space[words.data[after_space - 1] != 0x20]]
    cut = np.zeros(len(words.data) + 1, dtype=bool)
    for positions in cuts:
        cut[positions] = True
    cut[-1] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class PieceDictionary:
    """Encodes texts with one tokenizer file; keep one per process."""

    _open: dict[tuple[str, bool], PieceDictionary] = {}

    def __init__(self, tokenizer_json: str, byte_level: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.spans = byte_level_spans if byte_level else word_spans
        special = self.tokenizer.get_added_tokens_decoder()
        self.separator_id, token = next(((i, t.content) for i, t in special.items() if t.special), (None, None))
        self.separator = token
        patterns = [literal_pattern(t.content) for t in special.values()] + [WIDE_SPACE] * byte_level
        self.whole_text_pattern = "|".join(patterns)
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.at = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.length = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self.pool = np.zeros(POOL_IDS, dtype=np.int32)
        self.used = 0

    @classmethod
    def of(cls, tokenizer_json: str, byte_level: bool) -> PieceDictionary:
        """The process's dictionary for this tokenizer, made at first use."""
        key = (tokenizer_json, byte_level)
        if key not in cls._open:
            cls._open[key] = cls(tokenizer_json, byte_level)
        return cls._open[key]

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of stretches, encoded many at a time with a separator token between."""
        if self.separator is None:
            found = [x.ids for x in self.tokenizer.encode_batch(stretches, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], dtype=np.int32), np.array([len(ids) for ids in found])
        joined = [
            "".join(s + self.separator for s in stretches[i : i + JOINED_STRETCHES])
            for i in range(0, len(stretches), JOINED_STRETCHES)
        ]
        encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype=np.int32) for x in encoded])
        stops = np.flatnonzero(ids == self.separator_id)
        lengths = np.diff(stops, prepend=-1) - 1
        return ids[ids != self.separator_id], lengths

    def _learn(self, words: Words, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        _, first = np.unique(slots, return_index=True)
        data = words.data.tobytes()
        stretches = [data[s:e].decode("utf-8") for s, e in zip(starts[first].tolist(), ends[first].tolist())]
        ids, lengths = self._encode_stretches(stretches)
        if self.used + len(ids) > len(self.pool):
            self.keys[:] = 0
            self.used = 0
            if len(ids) > len(self.pool):
                self.pool = np.zeros(2 * len(ids), dtype=np.int32)
        self.pool[self.used : self.used + len(ids)] = ids
        self.at[slots[first]] = self.used + np.cumsum(lengths) - lengths
        self.length[slots[first]] = lengths
        self.keys[slots[first]] = keys[first]
        self.used += len(ids)

    def _encode_block(self, words: Words, with_ids: bool) -> Encoded:
        starts, ends = self.spans(words)
        keys = span_hashes(words, starts, ends) | np.uint64(1)
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        lengths = np.zeros(len(keys), dtype=np.int64)
        pieces = []
        todo = np.arange(len(keys))
        while len(todo):
            hit = self.keys[slots[todo]] == keys[todo]
            done = todo[hit]
            lengths[done] = self.length[slots[done]]
            if with_ids:
                pieces.append((done, ragged(self.pool, self.at[slots[done]].astype(np.int64), lengths[done])))
            todo = todo[~hit]
            if len(todo):
                self._learn(words, starts[todo], ends[todo], keys[todo], slots[todo])
        stops = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.zeros(stops[-1] if with_ids else 0, dtype=np.int32)
        for done, found in pieces:
            ids[ragged_positions(stops[done], lengths[done])] = found
        return Encoded(words.rows, ids, stops[np.searchsorted(starts, words.text_offsets)])

    def encode(self, texts: pa.Array, with_ids: bool = True):
        """Yield ``Encoded`` blocks that cover all texts in order; a null text has no ids.

        Without ``with_ids`` only the offsets are filled in.
        """
        whole = pc.match_substring_regex(texts, self.whole_text_pattern) if self.whole_text_pattern else None
        whole = np.zeros(len(texts), bool) if whole is None else whole.fill_null(False).to_numpy(zero_copy_only=False)
        usual = pc.if_else(pa.array(~whole), texts, "") if whole.any() else texts
        for words in word_blocks(usual):
            block = self._encode_block(words, with_ids)
            apart = np.flatnonzero(whole[block.rows])
            yield self._with_whole_texts(block, texts, apart, with_ids) if len(apart) else block

    def _with_whole_texts(self, block: Encoded, texts: pa.Array, apart: np.ndarray, with_ids: bool) -> Encoded:
        own = {
            int(i): self.tokenizer.encode(texts[block.rows.start + int(i)].as_py(), add_special_tokens=False).ids
            for i in apart
        }
        counts = np.diff(block.offsets)
        parts, cursor = [], 0
        for i, ids in own.items():
            if with_ids:
                parts += [block.ids[block.offsets[cursor] : block.offsets[i]], np.array(ids, dtype=np.int32)]
            counts[i], cursor = len(ids), i
        ids = np.concatenate([*parts, block.ids[block.offsets[cursor] :]]) if with_ids else block.ids
        return Encoded(block.rows, ids, np.concatenate([[0], np.cumsum(counts)]))


def literal_pattern(text: str) -> str:
    """``text`` as a literal in an Arrow regular expression."""
    return "".join(f"\\{c}" if not c.isalnum() and c.isascii() else c for c in text)


def ragged_positions(at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``at[i] .. at[i] + lengths[i]`` of all i, one after the other."""
    stops = np.cumsum(lengths)
    total = int(stops[-1]) if len(stops) else 0
    return np.arange(total) + np.repeat(at - (stops - lengths), lengths)


def ragged(values: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return values[ragged_positions(at, lengths)]
