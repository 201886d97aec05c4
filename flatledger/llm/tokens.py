"""Encoding whole texts with a `tokenizers` vocabulary file, fast on large corpora.

The library spends most of its time on words it has already seen.  A tokenizer
that drops white space encodes each word by itself, so ids are kept per word.
"""

from __future__ import annotations

import re
import struct
import sys
import threading
import types

import numpy as np

#: Words kept per worker process; later new words are encoded each time.
MAX_WORDS = 600_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Seconds without use after which a worker process drops its words.
REST = 10.0
#: White space that `str.split` cuts at and the tokenizer may not.
OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*#$%&]*)")


def _byte_letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.by_word = self._whole("ab cd\n ef") == self._whole("ab") + self._whole("cd") + self._whole("ef")
        self.direct = all(self._latin(w) == self._whole(w) for w in ("the", "Straße", "ÉCOLE", "Tokenizers", "ÿÀ"))
        ends = ",", "...", "?!", "***", ";:", "#$%&"
        self.ends_apart = all(self._whole(w + e) == self._whole(w) + self._whole(e) for w in ("the", "É", "s") for e in ends)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _latin(self, word: str) -> bytes:
        """Ids of a word of Latin letters, straight from the vocabulary's merges."""
        spelled = word.lower().encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        parts = LATIN.fullmatch(word) if self.direct else None
        if parts and not parts[2]:
            ids = self._latin(word)
        elif parts and self.ends_apart:  # the letters are often known without their punctuation
            ids = (self.get(parts[1]) or self._latin(parts[1])) + self[parts[2]]
        else:
            ids = self._whole(word)
        if len(self) < MAX_WORDS:
            self[word] = ids
        return ids

    def rest(self) -> None:
        """Drop the words soon, unless another task uses them first."""
        self.timer = threading.Timer(REST, self.clear)
        self.timer.daemon = True
        self.timer.start()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if not self.by_word:
            return self._whole(text)
        words = WORD.findall(text) if OTHER_SPACE.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def encoder(path: str) -> WordEncoder:
    """This process's encoder for `path`.

    Kept in a module of its own: functions sent to workers by value get fresh
    globals in every task, and each task would start without words.
    """
    kept = sys.modules.setdefault("_word_encoders", types.ModuleType("_word_encoders")).__dict__
    if path not in kept:
        kept[path] = WordEncoder(path)
    if timer := getattr(kept[path], "timer", None):
        timer.cancel()
    return kept[path]
