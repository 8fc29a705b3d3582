"""Token ids of whole texts, running the tokenizer once for each distinct word that a worker meets."""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
# Distinct words remembered by a worker; beyond it the memory starts afresh.
WORDS_KEPT = 800_000
# Ends each word where many are encoded as one text. Words that hold it are encoded alone.
_MARK = "\x02"
_JOINED = 1000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts without special tokens, with the ids that `Tokenizer.encode` gives for each whole text.

    For a tokenizer that drops white space, the ids of a text are those of its words in a row; any
    other tokenizer gets the whole texts.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.most_id = max(self._tokenizer.get_vocab().values(), default=0)
        words = ["One", "two,", "3rd", "it's", "(é)"]
        alone = [i for w in words for i in self._whole([w])[0]]
        self._marker = self._whole([_MARK])[0]
        self._by_word = len(self._marker) == 1 and alone == self._whole([" \n ".join(words) + "\t"])[0]
        self._ignores_case = self._whole(["One ÉA"]) == self._whole(["one Éa"])
        self._splits_stops = self._whole(["one,", "one."]) == self._whole(["one ,", "one ."])
        self._forget()

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)  # where the ids of each slot end; slot 0 is no word

    def _learn(self, words: list[str]) -> None:
        odd = [w for w in words if _MARK in w]
        plain = [w for w in words if _MARK not in w] if odd else words
        joined = [f" {_MARK} ".join(plain[i : i + _JOINED]) + f" {_MARK}" for i in range(0, len(plain), _JOINED)]
        parts = [np.array(ids, dtype=np.uint32) for ids in self._whole(joined)]
        ids = np.concatenate([*parts, np.zeros(0, np.uint32)])
        inner = ids != self._marker[0]
        sizes = np.diff(np.flatnonzero(~inner), prepend=-1) - 1
        alone = self._whole(odd)
        ids = np.concatenate([ids[inner], *(np.array(a, dtype=np.uint32) for a in alone)])
        sizes = np.append(sizes, [len(a) for a in alone]).astype(np.int64)
        old = len(self._slots)
        begin = int(self._ends[old])
        ends = begin + np.cumsum(sizes)
        self._ids = _room(self._ids, begin + len(ids))
        self._ends = _room(self._ends, old + 1 + len(ends))
        self._ids[begin : begin + len(ids)] = ids
        self._ends[old + 1 : old + 1 + len(ends)] = ends
        self._slots.update(zip([*plain, *odd], range(old + 1, old + 1 + len(ends))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the offsets of each text's ids; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._by_word:
            lists = self._whole(texts.to_pylist())
            return np.array([i for ids in lists for i in ids], dtype=np.uint32), np.cumsum([0, *map(len, lists)])
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        slots = self._parts(coded.dictionary).ravel()
        distinct, parts = _gather(self._ids, self._ends[slots - 1], self._ends[slots])
        at = np.asarray(coded.indices)
        ids, ends = _gather(distinct, parts[:-1:2][at], parts[2::2][at])
        offsets = np.asarray(split.offsets)
        return ids, ends[offsets - offsets[0]]

    def _parts(self, words: pa.Array) -> np.ndarray:
        """Two slots for each distinct word: the word itself, and the full stop or comma that ends it."""
        stopped = pc.match_substring_regex(words, r"^\pL+[.,]$") if self._splits_stops else pa.array(np.zeros(len(words), bool))
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words)
        if self._ignores_case:  # strings of special tokens keep their case
            stems = pc.if_else(pc.match_substring(stems, "<|"), stems, pc.ascii_lower(stems))
        coded = stems.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._slots) > WORDS_KEPT:
            self._forget()
        if new := [w for w in dict.fromkeys(["", ".", ",", *distinct]) if w not in self._slots]:
            self._learn(new)
        slot = self._slots.__getitem__
        own = np.fromiter(map(slot, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]
        comma = np.asarray(pc.ends_with(words, ","))
        return np.stack([own, np.where(np.asarray(stopped), np.where(comma, slot(","), slot(".")), slot(""))], axis=1)


def _gather(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given ranges of `values` in a row, and the offsets of each."""
    offsets = np.concatenate([[0], np.cumsum(ends - begins)])
    return values[np.repeat(begins - offsets[:-1], ends - begins) + np.arange(offsets[-1])], offsets


def _room(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this worker process; its memory of words serves all later tasks."""
    return TextEncoder(path)
