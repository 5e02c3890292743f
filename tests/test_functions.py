"""Tests for column expressions, using explicit inputs and expected outputs."""

from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit, size

from wardlake.functions import clinical, parsing, text
from wardlake.functions.spelling import edit_signatures

JANUARY_5 = datetime(2024, 1, 5)

CASES = {
    text.stripped: {
        "\t a b\xa0\u3000\n": "a b",
        "\u200ba": "\u200ba",
        " ": "",
        None: None,
    },
    text.folded: {" HbA1c\t": "hba1c", "ÉA": "éa"},
    text.title_cased: {
        value: value.strip().title()
        for value in (
            " likely PATHOGENIC ",
            "likely_pathogenic",
            "o'neil-2nd",
            "",
            "éa  éa",
        )
    },
    text.is_absent: {
        None: True,
        "": True,
        "\xa0": True,
        "unknown": True,
        " unknown": False,
    },
    text.informative: {" UNKNOWN": None, "\t": None, None: None, " Al": "al"},
    text.phone_digits: {
        "+1 (020) 3": "10203",
        "000-000": None,
        "none": None,
        "\u0667": None,
    },
    parsing.to_number: {
        "+7.1": 7.1,
        ".5": 0.5,
        "5.": 5.0,
        "-7.1E-1": -0.71,
        "\xa07\n": 7.0,
    }
    | dict.fromkeys(["", ".", "7d", "7f", "0x1p3", "NaN", "inf", "1e999"])
    | dict.fromkeys(["7,2", "<1", "7 1", "1e"]),
    parsing.to_whole_number: {
        "9007199254740993": 9007199254740993,
        " 30.0": 30,
        "-1e3": -1000,
    }
    | dict.fromkeys(["10.5", "9223372036854775808", "x", "", "1e400"]),
    parsing.to_datetime: {
        " 2024-01-05\t": JANUARY_5,
        "01/05/2024": JANUARY_5,
        "2024-01-05T23:59:59": JANUARY_5.replace(hour=23, minute=59, second=59),
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
        "0001-01-01": datetime(1, 1, 1),
    }
    | dict.fromkeys(
        ["2024-02-30", "31/12/2024", "2024-1-5", "2024", "0000-01-01", "", None]
    )
    | dict.fromkeys(
        ["2024-01-05 24:00:00", "2024-01-05T10:00:00Z", "01/05/2024 10:00:00"]
    ),
    parsing.to_system_time: {"2024-01-05 00:00:00": JANUARY_5, "2024-01-05": None},
    clinical.age: {"2000-12-31": 26, "2027-01-01": -1, "soon": None},
    clinical.age_band: {
        0: "0-9",
        49: "40-49",
        120: "120-129",
        121: None,
        -1: None,
        None: None,
    },
    clinical.code_category: {
        " e11.9": "E11",
        "O9A.1": "O9A",
        "CAT": None,
        "C1": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression_returns_expected_values(strained, function):
    inputs = strained.createDataFrame(
        [(value,) for value in CASES[function]], ["value"]
    )
    assert dict(inputs.select("value", function("value")).collect()) == CASES[function]


@pytest.mark.parametrize(
    "parse", [parsing.to_number, parsing.to_whole_number, parsing.to_datetime]
)
def test_malformed_text_is_rejected_before_casting(spark, monkeypatch, parse):
    # A strict cast surfaces the exception that try_cast would create and discard for each row.
    column_cls = type(col("value"))
    monkeypatch.setattr(column_cls, "try_cast", column_cls.cast)
    inputs = spark.createDataFrame([("unknown",), ("",), ("n/a",), (None,)], ["value"])
    assert inputs.select(parse("value")).collect() == [(None,)] * 4


def test_extra_date_formats_are_tried_after_defaults(spark):
    inputs = spark.createDataFrame([("01/05/2024",), ("31/12/2024",)], ["value"])
    parsed = inputs.select(parsing.to_datetime("value", ["dd/MM/yyyy"])).collect()
    assert [row[0] for row in parsed] == [JANUARY_5, datetime(2024, 12, 31)]


def test_strings_within_edit_distance_two_share_a_signature(spark):
    rng = Random(3)
    letters = "abcdefghijklmnoé\U0001d49c"

    def apply_random_edit(word):
        position = rng.randrange(len(word) + 1)
        inserted = rng.choice(["", *letters[:2]])
        return word[:position] + inserted + word[position + rng.randrange(2) :]

    words = ["".join(rng.choices(letters, k=length)) for length in [*range(1, 45)] * 60]
    pairs = spark.createDataFrame(
        [(word, apply_random_edit(apply_random_edit(word))) for word in words],
        ["a", "b"],
    )
    shares_signature = arrays_overlap(
        edit_signatures(col("a")), edit_signatures(col("b"))
    )
    assert pairs.filter(~shares_signature).collect() == []


def test_signature_count_is_bounded_for_long_text(spark):
    long_text = lit("".join(Random(1).choices("abcdefgh", k=20_000)))
    assert spark.range(1).select(size(edit_signatures(long_text))).first()[0] <= 45
