"""Token ids of whole texts, encoded inside tasks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHED_WORDS = 700_000
CACHED_WORD_BYTES = 64
GROUP_BYTES = 1 << 20
WORDS_AT_ONCE = 64
WORD_END = "</w>"

_encoders: dict[str, WordEncoder] = {}


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer, read on the driver and shipped with the job.

    ``path`` defaults to the word-level vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder of this definition; its word cache lives as long as the worker."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


class WordEncoder:
    """Encodes texts word by word with a tokenizer that never joins words.

    It suits tokenizers that lower-case and split at white space, where a
    text's ids are its words' ids in a row. Most words of a corpus recur, so
    each is encoded once and then looked up. Ids are little-endian unsigned
    32-bit integers.
    """

    #: A word that ends in a letter, then marks: the tokenizer always splits between the two.
    _marked = re.compile(rb"(.*[a-z])([^a-z0-9'<\x80-\xff]+)", re.DOTALL)

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, without special tokens."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_BYTES:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[bytes]) -> Iterator[bytes]:
        # A text that may name a special token is encoded as it is: there, case matters.
        split = [None if b"<|" in text else text.lower().split() for text in texts]
        self._learn(set().union(*(words for words in split if words)))
        find = self._ids.__getitem__
        for text, words in zip(texts, split):
            yield self._plain([text])[0] if words is None else b"".join(map(find, words))
        for word in {w for words in split if words for w in words if len(w) > CACHED_WORD_BYTES}:
            del self._ids[word]

    def _learn(self, words: set[bytes]) -> None:
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        new = words.difference(self._ids)
        parts = {word: match.groups() for word in new if (match := self._marked.fullmatch(word))}
        plain = new.difference(parts)
        for pair in parts.values():
            plain.update(pair)
        plain = list(plain.difference(self._ids))
        known = dict(zip(plain, self._plain(plain)))
        self._ids.update((w, known[w]) for w in new if w in known)
        for word, (core, marks) in parts.items():
            self._ids[word] = (known.get(core) or self._ids[core]) + (known.get(marks) or self._ids[marks])

    def _plain(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text; Latin words go in joined, which saves most of the cost of a call."""
        decoded = [t.decode("utf-8", "replace") for t in texts]
        out: list[bytes] = [b""] * len(texts)
        alone = []
        words = []
        for i, text in enumerate(decoded):
            (words if text.isalpha() and text.lower().isalpha() and max(text) < "\u0250" else alone).append(i)
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        joined = self._tokenizer.encode_batch_fast([" ".join([decoded[i] for i in g]) for g in groups],
                                                   add_special_tokens=False)
        for group, found in zip(groups, joined):
            ids = np.array(found.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            if len(ends) != len(group):  # a vocabulary without word ends
                alone += group
                continue
            data, start = ids.tobytes(), 0
            for i, end in zip(group, ends):
                out[i] = data[start:end]
                start = end
        found = self._tokenizer.encode_batch_fast([decoded[i] for i in alone], add_special_tokens=False)
        for i, encoding in zip(alone, found):
            out[i] = array("I", encoding.ids).tobytes()
        return out


def end_mark(end_id: int = END_ID) -> bytes:
    """The id that closes a document, as bytes."""
    return np.array([end_id], dtype="<u4").tobytes()
