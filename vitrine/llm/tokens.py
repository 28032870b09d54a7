"""Token ids of whole texts from the ``tokenizers`` library, at corpus speed.

Byte-pair encoders never merge across a word boundary, and a corpus repeats its words, so each
distinct word is encoded once per Python worker and its ids are reused. Texts whose white
space could join two words in one token take the library's ordinary path. The memos are
limited in size, so memory is bounded whatever the vocabulary.
"""

from __future__ import annotations

import functools
import re
import string
from array import array

from tokenizers import Tokenizer

MEMO_WORDS = 600_000
_LONG_WORD = 64
# White space that Python and the tokenizers may read differently, or that joins a neighbour.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_UNUSUAL_SPACE = re.compile(r"[^\S \n]|[ \n][ \n]|^[ \n]|[ \n]$")


# Byte-level vocabularies write a byte as itself where that is printable, the others in order
# from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: chr(b) for b in _PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}
_LAST_LATIN = "\u024f"


class _Memo(dict):
    """Ids of a word as little-endian 32-bit integers; unknown words are encoded on access.

    The words met first are mostly the frequent ones, so a full memo is kept. It starts anew
    once the words missing from it are many, as when the texts' language changes.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.missed = encode, 0

    def __missing__(self, word):
        ids = self.encode(word)
        if len(self) < MEMO_WORDS:
            if len(word) <= _LONG_WORD:
                self[word] = ids
        else:
            self.missed += 1
            if self.missed > 5 * MEMO_WORDS:
                self.clear()
                self.missed = 0
        return ids


class TextEncoder:
    """``encode(text)`` gives the text's ids as little-endian unsigned 32-bit integers.

    Strings such as ``<|endoftext|>`` inside a text are ordinary text, never control tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A tokenizer that drops white space splits every text there; others keep a word's
        # leading space inside its first token.
        self.drops_space = not self.plain(" \n ")
        self.folds_case = self.plain("A Z") == self.plain("a z")
        self.newline = self.plain("\n")
        self.space = "" if self.drops_space else " "
        self.model = self.tokenizer.model
        self.by_model = self._by_model(self.space + "probe") == self.plain(self.space + "probe")
        self.stems = _Memo(self._stem)
        self.tails = _Memo(self.plain)
        self.words = _Memo(self._word)

    def plain(self, text: str) -> bytes:
        """The library's ids of a text, without the memos."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _by_model(self, text: str) -> bytes:
        chars = "".join(map(_BYTE_CHARS.__getitem__, text.encode()))
        return array("I", [t.id for t in self.model.tokenize(chars)]).tobytes()

    def _stem(self, text: str) -> bytes:
        """A Latin word is one run for every splitter, so its merges need no splitting first."""
        word = text[1:] if text[:1] == " " else text
        if self.by_model and word.isalpha() and max(word) <= _LAST_LATIN:
            return self._by_model(text)
        return self.plain(text)

    def _word(self, word: str) -> bytes:
        """Closing punctuation is a token run of its own, so only the stem needs encoding."""
        if word[:1] == "\n":
            lead, word, space = self.newline, word[1:], ""
        else:
            lead, space = b"", self.space
        stem = word.rstrip(string.punctuation)
        split = len(stem) if stem[-1:].lower().isalnum() else len(word)
        stem, tail = word[:split], word[split:]
        if self.folds_case and stem and max(stem) <= _LAST_LATIN:
            stem = stem.lower()
        return lead + self.stems[space + stem] + (self.tails[tail] if tail else b"")

    def encode(self, text: str) -> bytes:
        if self.drops_space:
            if _SEPARATORS.search(text):
                return self.plain(text)
            return b"".join(map(self.words.__getitem__, text.split()))
        if not text or _UNUSUAL_SPACE.search(text):
            return self.plain(text)
        words = ("\n" + text).replace("\n", " \n").split(" ")
        return b"".join(map(self.words.__getitem__, words[1:]))[len(self.newline):]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of one vocabulary file, loaded once per Python worker."""
    return TextEncoder(path)
