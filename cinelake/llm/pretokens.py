"""Byte-level BPE by way of distinct pre-tokens.

A byte-level BPE splits a text into pre-tokens by a fixed pattern and merges
only inside them.  Texts repeat their pre-tokens, so each distinct one is
encoded once per worker process and looked up from then on.
"""

from __future__ import annotations

import re
from functools import cache

import regex
from tokenizers import Tokenizer

#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GENERAL = regex.compile(PATTERN)
#: The same pattern for texts of plain ASCII and Latin letters, where the standard library agrees and is faster.
_LATIN = re.compile(r"""'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_IS_LATIN = re.compile(r"[\t\n\r\x20-\x7eÀ-ÖØ-öø-ʯ]*")

#: Pre-tokens that a worker remembers before it starts anew.
REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte: itself if it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def splitter(text: str):
    """The compiled pattern to split this text with."""
    return _LATIN if _IS_LATIN.fullmatch(text) else _GENERAL


class PreTokens(dict):
    """Maps a pre-token to its ids as little-endian 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self._tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece in self._special:
            ids = self._encode(piece)
        else:  # already split, so only the merges are left to do
            letters = piece.encode().decode("latin-1").translate(_LETTERS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self._merge(letters)])
        self[piece] = ids
        return ids

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self._special)

    def split(self, text: str) -> list[str]:
        """A text's pre-tokens; a special token's string is one of its own."""
        if not self.has_special(text):
            return splitter(text).findall(text)
        parts = re.split(f"({'|'.join(map(re.escape, self._special))})", text)
        return [piece for k, part in enumerate(parts) for piece in ([part] if k % 2 else splitter(part).findall(part))]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; a special token's string in it is that token."""
        if self.has_special(text):
            return self._encode(text)
        return b"".join(map(self.__getitem__, splitter(text).findall(text)))


@cache
def shared_table(tokenizer_file: str) -> PreTokens:
    """The worker process's table for a vocabulary: later tasks go on with what earlier ones encoded."""
    return PreTokens(tokenizer_file)
