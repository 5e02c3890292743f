"""Blocking keys for fuzzy joins on strings within an edit distance of two."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    concat,
    flatten,
    floor,
    greatest,
    left,
    lit,
    sequence,
    substr,
    transform,
    when,
)

MAX_EDITS = 2

# Strings up to this length use deletion variants as keys: selective, but quadratic in number.
_SHORT_TEXT_LENGTH = 18
_NUM_SEGMENTS = MAX_EDITS + 1


def deletion_variants(text: Column) -> Column:
    """Generate every variant of the string with up to two characters deleted."""
    end = F.length(text) + 1

    def delete_chars(first_pos: Column, second_pos: Column) -> Column:
        return concat(
            left(text, first_pos - 1),
            substr(text, first_pos + 1, second_pos - first_pos - 1),
            substr(text, second_pos + 1),
        )

    return flatten(
        transform(
            sequence(lit(1), end),
            lambda i: transform(sequence(i, end), lambda j: delete_chars(i, j)),
        )
    )


def _candidate_segments(text: Column) -> Column:
    """Return the substrings that could be one of three segments of a same-length or shorter match.

    Two edits alter at most two of its segments and shift the third by at most two positions.
    """

    def get_segments(match_length: Column) -> Column:
        width = floor(match_length / _NUM_SEGMENTS).cast("int")
        starts = flatten(
            transform(
                sequence(lit(1), width * _NUM_SEGMENTS, width),
                lambda start: sequence(
                    greatest(start - MAX_EDITS, lit(1)), start + MAX_EDITS
                ),
            )
        )
        return transform(starts, lambda start: substr(text, start, width))

    return flatten(
        transform(sequence(F.length(text) - MAX_EDITS, F.length(text)), get_segments)
    )


def edit_signatures(text: Column) -> Column:
    """Return blocking keys such that two strings within ``MAX_EDITS`` edits share at least one."""
    empty_array = array().cast("array<string>")
    return array_union(
        when(
            F.length(text) <= _SHORT_TEXT_LENGTH + MAX_EDITS, deletion_variants(text)
        ).otherwise(empty_array),
        when(F.length(text) > _SHORT_TEXT_LENGTH, _candidate_segments(text)).otherwise(
            empty_array
        ),
    )


def char_ngrams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of size ``length``; ``text`` must not be shorter."""
    starts = sequence(lit(1), F.length(text) - length + 1)
    return array_distinct(
        transform(starts, lambda start: substr(text, start, lit(length)))
    )
