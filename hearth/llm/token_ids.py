"""Token ids of whole texts, with each distinct word tokenized once.

For tokenizers that drop white space, a text's ids are the ids of its words one
after the other. Natural text repeats its words, so a worker keeps the ids of the
words it has seen and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa

from hearth.llm.words import hash_spans, text_bytes, word_bounds

#: Words that a worker remembers before it starts afresh; about 150 bytes each.
KEPT_WORDS = 1_500_000
_MARK = "\x1e"
_WORDS_A_CALL = 64


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition, to be sent to the tasks; read where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s : s + c]`` for each start and count, one after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if ends.size else 0
    return values[np.arange(total) + np.repeat(starts - (ends - counts), counts)]


class TextEncoder:
    """Ids without special tokens, equal to those of the tokenizer over each whole text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._places: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 16, np.int64)
        self._used = 0

    def _keep(self, keys: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
        while self._used + ids.size > self._ids.size:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while len(self._places) + len(keys) + 1 > self._starts.size:
            self._starts = np.concatenate([self._starts, np.zeros_like(self._starts)])
        at = len(self._places)
        self._ids[self._used : self._used + ids.size] = ids
        self._starts[at + 1 : at + 1 + len(keys)] = self._used + np.cumsum(counts)
        self._used += ids.size
        self._places.update(zip(keys, range(at, at + len(keys))))

    def _learn(self, keys: list[int], words: list[str]) -> None:
        plain = [i for i, word in enumerate(words) if _MARK not in word]
        parts = [words[i] for i in plain]
        calls = [
            f" {_MARK} ".join(parts[i : i + _WORDS_A_CALL]) + f" {_MARK}" for i in range(0, len(parts), _WORDS_A_CALL)
        ]
        if calls:
            found = self._tokenizer.encode_batch_fast(calls, add_special_tokens=False)
            ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
            marks = np.flatnonzero(ids == self._mark[0])
            counts = np.diff(marks, prepend=-1) - 1
            self._keep([keys[i] for i in plain], np.delete(ids, marks), counts)
        for i in sorted(set(range(len(words))) - set(plain)):
            ids = np.array(self._tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32)
            self._keep([keys[i]], ids, np.array([ids.size]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, and where each text's ids start."""
        data, offsets = text_bytes(texts)
        starts, ends = word_bounds(data, offsets)
        which, keys = pd.factorize(hash_spans(data, starts, ends))
        if len(self._places) + len(keys) > KEPT_WORDS:
            self._forget()
        keys = keys.tolist()
        new = np.array([i for i, key in enumerate(keys) if key not in self._places], np.int64)
        if new.size:
            first = np.zeros(len(keys), np.int64)
            first[which[::-1]] = np.arange(which.size - 1, -1, -1)
            raw = data.tobytes()
            words = [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[new]]
            self._learn([keys[i] for i in new], words)
        places = np.fromiter((self._places[key] for key in keys), np.int64, len(keys))[which]
        lengths = self._starts[places + 1] - self._starts[places]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
        return gather(self._ids, self._starts[places], lengths), bounds


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(definition)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(bounds.size)
