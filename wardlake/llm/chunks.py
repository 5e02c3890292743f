"""Split texts into independently tokenizable chunks, and pre-tokenize the chunks into words.

Normalization and pre-tokenization cost far more than a lookup, so they run once per distinct
chunk. A chunk ends where whitespace begins, and also between a letter and a punctuation mark if
the tokenizer splits there.
"""

import re
import string
from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardlake.functions.text import WHITE_SPACE

# Optional leading whitespace and one letter, followed by lowercase letters only.
_PLAIN_WORD_PATTERN = re.compile(r"([ \n]{0,2}[A-Za-z])([a-z]+)")

Words = tuple[str | int, ...]


class ChunkPreTokenizer:
    """Applies a tokenizer's normalizer and pre-tokenizer to the text between ``special`` tokens."""

    def __init__(self, tokenizer: Tokenizer, special: Mapping[str, int]):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = special
        longest_first = sorted(special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split_head = lru_cache(None)(self._split)

        probe = " a" + string.ascii_lowercase * 4
        has_alphabetic_special = any(token.strip().isalpha() for token in special)
        self._letters_run_on = not has_alphabetic_special and (
            self._split(probe) == self._run_on(probe[:2], probe[2:])
        )
        self._cuts = self._cutting_pairs().ravel()

    def cut(self, texts: Iterable[str]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return the chunks of all texts in order, and each text's offset into that array."""
        encoded = [text.encode() for text in texts]
        buffer = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(buffer)
        )
        return chunks, chunk_offsets.searchsorted(text_offsets)

    def words(self, chunk: str) -> Words:
        """Return a chunk's normalized words, interleaved with the ids of any special tokens."""
        if self._letters_run_on and (match := _PLAIN_WORD_PATTERN.fullmatch(chunk)):
            return self._run_on(*match.groups())
        return self._split(chunk)

    def _run_on(self, head: str, suffix: str) -> Words:
        """Append ``suffix`` to the last word of the cached split of ``head``.

        This fast path works because most tokenizers leave trailing lowercase letters unchanged.
        """
        words = self._split_head(head)
        return *words[:-1], words[-1] + suffix

    def _split(self, chunk: str) -> Words:
        words = []
        for part in self._at_special.split(chunk):
            if part in self._special:
                words.append(self._special[part])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return tuple(words)

    def _cutting_pairs(self) -> np.ndarray:
        """Build a lookup table of chunk boundaries, indexed by two consecutive UTF-8 bytes."""
        delimiters = [
            ord(char)
            for char in set(string.punctuation).difference(*self._special)
            if self._split(f"a{char}s") == self._split("a") + self._split(f"{char}s")
        ]
        is_boundary = np.zeros((256, 256), bool)
        is_boundary[:, list(string.whitespace.encode())] = True
        is_boundary[[space.encode()[-1] for space in WHITE_SPACE]] = False
        is_boundary[np.ix_(list(string.ascii_letters.encode()), delimiters)] = True
        return is_boundary
