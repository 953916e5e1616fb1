"""Byte-pair encoding of whole texts, with a memo of the words already encoded."""

from __future__ import annotations

import os
import re

import numpy as np

# A single space before a visible character always starts a new unit of the
# byte-level split, so the parts of a text can be encoded one by one.
WORD_BREAK = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")
# Marks after a word are units of their own, and so are a line end and the word after it.
UNITS = re.compile(r"([^\W_]+)([^\w\s]*(?:\n(?=[^\W_]))?)(?:(?<=\n)([^\W_]+)([^\w\s]*))?")
# Words of letters below this one are single units in every version of Unicode that splits them.
OLD_LETTERS = "\u0500"
# The byte-level alphabet: visible Latin-1 characters stand for their own byte, the others follow from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}
MEMO_WORDS = 400_000
MEMO_LETTERS = 48

_encoders: dict[tuple[str, int], "Encoder"] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, closed by ``end_id``.

    Most words of a corpus repeat, so the ids of up to ``MEMO_WORDS`` words are kept.
    The memo changes the time an encoding takes, never its result.
    """

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.coded = [np.array([i], "<u4").tobytes() for i in range(max(self.tokenizer.get_vocab().values()) + 1)]
        self.end = np.array([end_id], "<u4").tobytes()
        self.memo: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _units(self, texts: list[str], before: str = "") -> dict[str, bytes]:
        """The ids of each text after ``before``; a word of letters needs no split, only the merges of its bytes."""
        found, others, coded, merge, start = {}, [], self.coded, self.merge, before.translate(ALPHABET)
        for text in texts:
            if text.isalpha() and (text.isascii() or max(text) < OLD_LETTERS):
                letters = text if text.isascii() else text.encode().decode("latin-1").translate(ALPHABET)
                found[text] = b"".join([coded[token.id] for token in merge(start + letters)])
            else:
                others.append(text)
        found.update(zip(others, self._ids([before + text for text in others])))
        return found

    def _words(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words that follow a space, put together from those of their units."""
        memo, inner = self.memo, self.inner
        split = {word: found.groups("") for word in words if not word.isalpha() and (found := UNITS.fullmatch(word))}
        fresh = self._units(({units[0] for units in split.values()} | (words - split.keys())).difference(memo), " ")
        if len(inner) > MEMO_WORDS:
            inner.clear()
        inner.update(self._units({unit for units in split.values() for unit in units[1:]}.difference(inner)))
        for word, (first, marks, second, ends) in split.items():
            if word != first:
                fresh[word] = (fresh.get(first) or memo[first]) + inner[marks] + inner[second] + inner[ends]
        return fresh

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a null text counts as empty."""
        memo = self.memo
        parts = [(text or "").split(" ") for text in texts]
        starts = [p.pop(0) for p in parts]
        new = set().union(*parts).difference(memo)
        if any(not word or word[0].isspace() for word in new):
            for i, text in enumerate(texts):
                if text and OTHER_SPACE.search(text):
                    starts[i], *parts[i] = WORD_BREAK.split(text)
            new = set().union(*parts).difference(memo)
        fresh = self._words(new)
        full = len(memo) >= MEMO_WORDS
        memo.update(fresh)
        found = [start + b"".join(map(memo.__getitem__, p)) + self.end for start, p in zip(self._ids(starts), parts)]
        for word in fresh:
            if full or len(word) > MEMO_LETTERS:
                del memo[word]
        return found


def encoder(path: str, end_id: int) -> Encoder:
    """The encoder of this Python process; tasks that follow each other share its memo."""
    if (path, end_id) not in _encoders:
        _encoders[path, end_id] = Encoder(path, end_id)
    return _encoders[path, end_id]


def slices(texts: list[str | None], limit: int = 1_000_000) -> list[tuple[int, int]]:
    """Ranges of texts with about ``limit`` characters each, at least one text in each.

    The words of a range are held together, so short ranges take less memory and stay in the processor's cache.
    """
    out, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            out.append((start, i + 1))
            start, size = i + 1, 0
    return out + [(start, len(texts))] * (start < len(texts))
