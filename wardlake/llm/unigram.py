"""Token counting for unigram models without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass over
these matches tracks only the best score and its token count at each position, so no lattice or
backtracking is needed.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardlake.llm.rows import BatchTransform, map_batches, get_text_strings

# Unigram tokenizer conventions: the marker that replaces a space, and the penalty subtracted from
# the lowest piece score to score an out-of-vocabulary character.
WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The piece ``scores``, and whether unknown characters fall back to byte tokens."""

    scores: Mapping[str, float]
    byte_fallback: bool = False


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load the non-reserved pieces of a SentencePiece model, with log probabilities as scores.

    BPE models store integer ranks instead. These are converted to probabilities using Zipf's law,
    so the resulting token counts only approximate those of the BPE tokenizer.
    """
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked_pieces = list(enumerate(sorted(scores, key=scores.get, reverse=True), 1))
        harmonic_sum = sum(1 / rank for rank, _ in ranked_pieces)
        scores = {
            piece: -math.log(rank * harmonic_sum) for rank, piece in ranked_pieces
        }
    return Vocabulary(scores, byte_fallback=any(map(model.is_byte, piece_ids)))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``: the number of pieces in the best segmentation of the full text.

    Counts match the ``tokenizers`` library's Unigram model with the Metaspace pre-tokenizer. A word
    begins at the start of the text and at every space. Ties are broken in favour of the longer
    final piece. A run of unknown characters is one token, or one per byte with byte fallback.
    Null and empty texts have 0 tokens.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces.")

    def make_transform() -> BatchTransform:
        counter = TokenCounter(vocabulary)
        return lambda batch: [[counter.count(text) for text in get_text_strings(batch)]]

    return map_batches(docs, make_transform, "n_tokens bigint")


def aggregate_token_counts(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of :func:`count_tokens` into document and token totals per group."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


class TokenCounter:
    """A per-task token counter with an Aho-Corasick automaton and a per-word LRU cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._count_word = lru_cache(1 << 18)(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        words = (
            text.replace(WORD_BOUNDARY_MARKER, " ").removeprefix(" ").split(" ")
            if text
            else []
        )
        return sum(map(self._count_word, words))

    def _viterbi(self, word: str) -> int:
        word = WORD_BOUNDARY_MARKER + word
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        # Matches are ordered by ascending end, then descending length, so longer pieces win ties.
        matches = self._automaton.iter(word)
        end, match = next(matches, (None, None))
        for position, character in enumerate(word):
            best_score, best_count = -math.inf, 0
            while end == position:
                length, score = match
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    best_count = counts[-length] + 1
                end, match = next(matches, (None, None))
            is_unknown = (
                character not in self._vocabulary.scores
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                byte_fallback = self._vocabulary.byte_fallback
                best_score = scores[-1] + self._unknown_score
                best_count = counts[-1] + (
                    len(character.encode()) if byte_fallback else not prev_is_unknown
                )
            scores.append(best_score)
            counts.append(best_count)
            prev_is_unknown = is_unknown
        return counts[-1]
