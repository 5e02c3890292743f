"""A pair of zstandard dictionaries for distinguishing toxic from non-toxic text.

A toxic document differs from a non-toxic one in only a few words. Dictionaries trained on whole
documents would differ mostly by noise, which would mask that signal. Instead, one is trained on
the discriminative words of toxic documents, and the other on similar-looking words from non-toxic
documents that could cause false positives.
"""

import heapq
import math
import operator
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard

WINDOW_WORDS = 16

_DICTIONARY_BYTES = 1 << 16
# zstandard only compresses a block if that saves several bytes, which this padding guarantees.
_TAIL_PADDING = bytes(32)
_ALNUM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

_STEM_BYTES = (4, 5, 6, 7)
# A stem is discriminative if the log odds that it is ``_MIN_LIFT`` times as common in toxic text
# as in non-toxic text, rather than equally common, are at least ``_MIN_SUPPORT``.
_MIN_LIFT = 50
_MIN_SUPPORT = 6.0
# Multiplier applied to a family's weight each time it supports a selected stem.
_DECAY_FACTOR = 0.9


class Example(NamedTuple):
    """A labeled text. Near-duplicates usually share a ``family`` and count as one observation."""

    toxic: bool
    text: str
    family: int


def make_example(toxic: bool, text: str) -> Example:
    """Create an example whose family is the MinHash of its word trigrams."""
    words = _tokenize(text)
    trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
    return Example(
        toxic, text, min(map(zlib.crc32, trigrams), default=zlib.crc32(text.encode()))
    )


class CompressionDistance:
    """Compares how well two dictionaries compress the windows of a text."""

    def __init__(self, toxic_dictionary: bytes, non_toxic_dictionary: bytes):
        # The fast strategy with a target length skips literal compression, so only matches count.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, min_match=7, target_length=1, hash_log=17
        )
        # Toxic text also contains non-toxic words. Both compressors hold them at the same offsets,
        # so their savings cancel out.
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content.rjust(2 * _DICTIONARY_BYTES, b"\1"),
                    zstandard.DICT_TYPE_RAWCONTENT,
                ),
                compression_params=params,
            )
            for content in (
                toxic_dictionary + non_toxic_dictionary,
                non_toxic_dictionary,
            )
        )

    def gain(self, words: Sequence[bytes]) -> int:
        """Return the bytes that the toxic dictionary saves over the non-toxic one on a window."""
        window = _join_with_checksums(words) + _TAIL_PADDING
        return len(self._ordinary.compress(window)) - len(self._toxic.compress(window))

    def gains(self, text: str) -> np.ndarray:
        """Return the gain of each window of a text, after lowercasing and removing punctuation."""
        words = _tokenize(text)
        starts = range(0, len(words), WINDOW_WORDS)
        return np.array(
            [self.gain(words[start : start + WINDOW_WORDS]) for start in starts], int
        )


def train_dictionaries(examples: Iterable[Example]) -> tuple[bytes, bytes]:
    """Train and return the toxic and non-toxic dictionaries."""
    families_by_word = defaultdict(set)
    non_toxic_counts = Counter()
    for toxic, text, family in examples:
        if toxic:
            for word in set(_tokenize(text)):
                families_by_word[word].add(family)
        else:
            non_toxic_counts.update(set(_tokenize(text)))
    toxic_words = _select_discriminative_words(families_by_word, non_toxic_counts)
    toxic_dictionary = _train_dictionary(
        {word: len(families_by_word[word]) for word in toxic_words}
    )
    scorer = CompressionDistance(toxic_dictionary, b"")
    hard_negatives = (
        word
        for word in non_toxic_counts.keys() - toxic_words
        if scorer.gain([word]) > 0
    )
    return toxic_dictionary, _train_dictionary(
        {word: non_toxic_counts[word] for word in hard_negatives}
    )


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ALNUM_TRANSLATION_TABLE).split()


def _join_with_checksums(words: Sequence[bytes]) -> bytes:
    """Concatenate words, following each with its checksum instead of a space.

    Encoding a match costs about three bytes, which is nearly all that a short word could save.
    With the checksum, a whole-word match saves clearly more than any partial match.
    """
    return b"".join(map(operator.add, words, map(xxhash.xxh3_64_digest, words)))


def _select_discriminative_words(
    families_by_word: Mapping[bytes, set[int]], non_toxic_counts: Counter
) -> set[bytes]:
    """Select words that are significantly overrepresented in toxic text, whole or by prefix.

    Like zstandard's own trainer, this uses a greedy cover: a family's weight decays with each
    selected stem it supports, which excludes its incidental words.
    """
    words_by_stem = defaultdict(list)
    for word in families_by_word:
        for stem in {word + b" ", *(word[:length] for length in _STEM_BYTES)}:
            words_by_stem[stem].append(word)
    sorted_words = sorted(word + b" " for word in non_toxic_counts)
    cumulative_counts = [
        0,
        *accumulate(non_toxic_counts[word[:-1]] for word in sorted_words),
    ]

    toxic_count = sum(map(len, families_by_word.values()))
    base_rate = (toxic_count + 1) / (toxic_count + cumulative_counts[-1] + 2)
    lifted_rate = _MIN_LIFT * base_rate / (_MIN_LIFT * base_rate + 1 - base_rate)
    pos_weight = math.log(lifted_rate / base_rate)
    neg_weight = math.log((1 - base_rate) / (1 - lifted_rate))
    family_use_counts = Counter()
    selected_words = set()

    def get_families(stem: bytes) -> set[int]:
        return set().union(*map(families_by_word.get, words_by_stem[stem]))

    def compute_support(stem: bytes) -> float:
        start, end = (
            cumulative_counts[bisect_left(sorted_words, bound)]
            for bound in (stem, stem + b"\xff")
        )
        weighted_count = math.fsum(
            _DECAY_FACTOR ** family_use_counts[family] for family in get_families(stem)
        )
        return pos_weight * weighted_count - neg_weight * (end - start)

    def is_likely_toxic(word: bytes) -> bool:
        return (
            pos_weight * len(families_by_word[word])
            > neg_weight * non_toxic_counts[word]
        )

    candidates = (
        (-pos_weight * len(get_families(stem)), stem) for stem in words_by_stem
    )
    heap = sorted(
        candidate for candidate in candidates if -candidate[0] >= _MIN_SUPPORT
    )
    while heap and -heap[0][0] >= _MIN_SUPPORT:
        negated_bound, stem = heapq.heappop(heap)
        if (support := compute_support(stem)) < -negated_bound:
            heapq.heappush(heap, (-support, stem))
        elif (
            new_words := set(filter(is_likely_toxic, words_by_stem[stem]))
            - selected_words
        ):
            selected_words |= new_words
            family_use_counts.update(get_families(stem))
    return selected_words


def _train_dictionary(word_counts: Mapping[bytes, int]) -> bytes:
    """Train a dictionary from word frequencies, using the raw samples if there are too few."""
    shifts = range(max(word_counts.values(), default=0).bit_length())
    samples = [
        _join_with_checksums([word])
        for shift in shifts
        for word in sorted(word_counts)
        if word_counts[word] >> shift
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"".join(samples)
    return dictionary.as_bytes()
