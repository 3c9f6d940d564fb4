"""Token ids of whole columns of texts, from a public tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from crashlake.llm.words import SPACED, Words, text_buffers

#: Word parts a task remembers before it starts anew, and slots to find them.
CACHE_PARTS = 1_500_000
SLOT_BITS = 22

_SMALL = np.array([97 <= b <= 122 or 65 <= b <= 90 for b in range(256)])
_ASCII_MARK = np.array([32 < b < 127 for b in range(256)]) & ~_SMALL


class _Known:
    """Ids of word parts, found by the hash of the part.

    A part has two slots it may be in; a newer part may take the slot of an
    older one, which is then encoded again when it comes back.
    """

    def __init__(self, size: int = CACHE_PARTS) -> None:
        self.entry = np.zeros(1 << SLOT_BITS, np.int32)  # 0: free
        self.keys = np.zeros(size + 2, np.uint64)
        self.first = np.zeros(size + 2, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.size = 1

    @staticmethod
    def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> np.uint64(64 - SLOT_BITS), keys & np.uint64((1 << SLOT_BITS) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each part, -1 if it isn't known."""
        one, two = self._slots(keys)
        found = self.entry[one]
        rest = np.flatnonzero(self.keys[found] != keys)
        again = self.entry[two[rest]]
        found[rest] = np.where(self.keys[again] == keys[rest], again, -1)
        return found

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Remember different new parts; returns their entries."""
        entries = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        ends = self.first[self.size] + np.cumsum(sizes)
        if len(keys) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.first[self.size] : self.first[self.size] + len(ids)] = ids
        self.first[self.size + 1 : self.size + 1 + len(keys)] = ends
        self.keys[self.size : self.size + len(keys)] = keys
        self.size += len(keys)
        one, two = self._slots(keys)
        slots = np.where(self.entry[one] == 0, one, two)
        # Of parts that share a slot, one gets it whole.
        slots, which = np.unique(slots, return_index=True)
        self.entry[slots] = entries[which]
        return entries


class ColumnTokenizer:
    """Encodes blocks of texts as their tokenizer would, text by text.

    A tokenizer that drops white space and marks the ends of words gives a word
    part the same ids wherever it stands, so each different part of a block is
    encoded once and remembered.  Any other tokenizer encodes whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        config = json.loads(self.tokenizer.to_str())
        suffix = config["model"].get("end_of_word_suffix")
        self.by_part = bool(suffix) and "\\\\s+" in json.dumps(config["normalizer"])
        self.known = _Known()
        if self.by_part:
            size = self.tokenizer.get_vocab_size()
            self.final = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)])
            # Lower-case Latin words need neither the normalizer nor its patterns.
            self.letters = Tokenizer.from_file(path)
            self.letters.normalizer = normalizers.Sequence([])
            self.letters.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            self.special = [t["content"].encode() for t in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's begin."""
        if not self.by_part:
            each = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for ids in each for i in ids], np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in each])]).astype(np.int64)
        ids, ends, parts = self.encode_parts(texts)
        return ids, ends[parts.first]

    def encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """All ids, where each word part's begin, and the parts."""
        parts, letter = self._parts(texts)
        entry = self.known.find(parts.hashes)
        new = np.flatnonzero(entry < 0)
        if len(new):
            if self.known.size + len(new) > len(self.known.first) - 2:
                self.known, new = _Known(max(CACHE_PARTS, len(parts))), np.arange(len(parts))
            entry[new] = self._learn(parts, new, letter)
        first = self.known.first[entry]
        size = self.known.first[entry + 1] - first
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.known.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
        return ids, ends, parts

    def _parts(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Words cut where letters meet ASCII digits or marks, which no token
        spans; an apostrophe stays with the letters after it."""
        data, _ = text_buffers(texts)
        letter = _SMALL[data]
        latin = np.flatnonzero(data[:-1] == 0xC3) if len(data) else np.empty(0, int)
        latin = latin[(data[latin + 1] & 0xBF != 0x97) & (data[latin + 1] != 0xB7)]
        letter[latin] = letter[latin + 1] = True
        mark = _ASCII_MARK[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:] & (data[:-1] != 39)
        if any(s in data.tobytes() for s in self.special):
            spaced = Words(texts, SPACED)
            for i, word in enumerate(spaced.strings(np.arange(len(spaced)))):
                if any(s in word for s in self.special):
                    cut[spaced.start[i] : spaced.stop[i]] = False
        return Words(texts, SPACED, lower=True, cuts=cut), letter

    def _learn(self, parts: Words, new: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Encode each different part once; returns the entry of every part."""
        keys, at, which = np.unique(parts.hashes[new], return_index=True, return_inverse=True)
        at = new[at]
        sums = np.concatenate([[0], np.cumsum(~letter)])
        words = sums[parts.stop[at]] == sums[parts.start[at]]
        entries = np.empty(len(keys), np.int32)
        # Parts of letters alone are single words to the tokenizer: many go in
        # one text, and their ids are told apart by the marks of word ends.
        text = b" ".join(parts.strings(at[words])).decode().lower()
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.final[ids]) + 1
        entries[words] = self.known.add(keys[words], np.diff(np.concatenate([[0], ends])), ids)
        rest = [w.decode("utf-8", "replace") for w in parts.strings(at[~words])]
        each = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)] if rest else []
        entries[~words] = self.known.add(
            keys[~words], np.array([len(x) for x in each], np.int64), np.array([i for x in each for i in x], np.uint32))
        return entries[which]


@lru_cache(maxsize=2)
def column_tokenizer(path: str) -> ColumnTokenizer:
    """One tokenizer for each file and Python worker, kept between tasks."""
    return ColumnTokenizer(path)
