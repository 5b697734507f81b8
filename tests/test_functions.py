import csv
import hashlib
import io
import random
from datetime import date, datetime
from math import inf, nan

import pytest

from playledger.functions import json_values
from playledger.functions.csv_fields import split_fields
from playledger.functions.dates import hour_start, to_date, to_utc
from playledger.functions.keys import NULL_PLACEHOLDER, surrogate_key
from playledger.functions.nested import pluck
from playledger.functions.numbers import (
    finite,
    null_outside,
    rounded_total,
    sum_amounts,
    to_double_or_null,
    to_int,
)
from playledger.functions.text import (
    blank_to_null,
    normalize_nfkd,
    loose_key,
    match_key,
    normalize_words,
    trigrams,
)
from playledger.functions.titles import instalment, series_name
from playledger.reports import create_report_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(column_fn, data_type: str, cases: list[tuple]) -> None:
        df = create_report_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        assert [result for (result,) in df.select(column_fn("value")).collect()] == [
            expected for _, expected in cases
        ]

    return assert_cases


def test_blank_to_null_trims_only_ascii_spaces(check):
    check(
        blank_to_null,
        "string",
        [(" a ", "a"), ("  ", None), (None, None), ("\t", "\t"), (" ", " ")],
    )


def test_match_key_is_locale_independent(check):
    check(
        match_key,
        "string",
        [(" ÉCLAIR II ", "éclair ii"), ("A  B", "a  b"), ("ЖУР", "жур")],
    )


def test_normalization_strips_accents_and_punctuation(check):
    check(
        loose_key,
        "string",
        [
            ("Éclair: II!", "eclairii"),
            ("ﬁnal Ⅳ ２", "finaliv2"),
            ("?!", ""),
            (None, None),
        ],
    )
    check(
        lambda name: normalize_words(normalize_nfkd(name)),
        "string",
        [("Éclair's  Sky-Yard!", "eclairs sky yard")],
    )


def test_trigrams_count_code_points(check):
    check(
        trigrams,
        "string",
        [("ab", []), ("aaaa", ["aaa"]), ("a🎲\nb", ["a🎲\n", "🎲\nb"])],
    )


def test_integers_round_half_away_from_zero(check):
    check(
        to_int,
        "double",
        [
            (2.5, 3),
            (-2.5, -3),
            (2006.0, 2006),
            (0.49999999999999994, 0),
            (3e9, None),
            (nan, None),
        ],
    )


def test_to_double_or_null_parses_only_plain_decimals(check):
    cases = [
        (" 7.5 ", 7.5),
        ("+.5", 0.5),
        ("tbd", None),
        ("7,5", None),
        ("1e1", None),
        ("9" * 400, None),
    ]
    check(to_double_or_null, "string", cases)


def test_bounds_are_inclusive_and_invalid_values_become_null(check):
    check(
        lambda value: null_outside(value, 0, 100),
        "int",
        [(-1, None), (0, 0), (100, 100), (101, None)],
    )
    check(finite, "double", [(1.0, 1.0), (nan, None), (-inf, None)])


def test_totals_round_as_decimals(check):
    check(
        rounded_total,
        "double",
        [(1.005, 1.01), (-1.005, -1.01), (2.675, 2.68), (0.1 + 0.2, 0.3), (None, None)],
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, -0.3], 0.0),
        ([0.01] * 1_000, 10.0),
        ([None], 0.0),
        ([1e300, 1.0], 1e300),
        ([0.004, 0.004], 0.008),
    ],
)
def test_sum_amounts_is_exact_for_two_decimals_and_includes_other_values(
    spark, amounts, total
):
    assert (
        create_report_df(spark, zip(amounts), "amount double")
        .agg(sum_amounts("amount"))
        .first()[0]
        == total
    )


def test_parses_series_name_and_instalment_from_title(check):
    titles = {
        "Sky Yard": ("Sky Yard", 1),
        "The Sky Yard 12 HD": ("Sky Yard", 12),
        "SKY YARD III: Night 7": ("SKY YARD", 3),
        "Sky Yard 2\t": ("Sky Yard", 2),
        "Sky Yard HD": ("Sky Yard", 1),
        "Sky Yard 2006": ("Sky Yard", None),
        "Sky Yard: Origins": ("Sky Yard", None),
        "Sky Vivid": ("Sky Vivid", 1),
        "42": ("42", 1),
    }
    check(
        series_name,
        "string",
        [(title, series) for title, (series, _) in titles.items()],
    )
    check(
        instalment, "string", [(title, number) for title, (_, number) in titles.items()]
    )


def test_invalid_dates_become_null(check):
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-2-1", None),
        ("0000-01-01", None),
    ]
    check(to_date, "string", cases)


def test_timestamps_are_utc_regardless_of_session_time_zone(check):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    cases = [
        ("2024-03-10T02:30:00", new_york_dst_gap),
        ("2024-03-10T04:30:00+02:00", new_york_dst_gap),
        ("2024-03-10T02:00:00-00:30", new_york_dst_gap),
        ("2024-03-10T02:30:00.0000019Z", new_york_dst_gap.replace(microsecond=1)),
        ("2024-03-10T24:00:00", None),
        ("2024-03-10", None),
    ]
    check(to_utc, "string", cases)
    check(hour_start, "timestamp_ntz", [(new_york_dst_gap, datetime(2024, 3, 10, 2))])


def test_surrogate_key_hashes_strings_with_null_placeholder(check):
    def md5(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    check(surrogate_key, "bigint", [(3498, md5("3498"))])
    composite_key_cases = [
        ("é", md5("é-é")),
        (None, md5(f"{NULL_PLACEHOLDER}-{NULL_PLACEHOLDER}")),
    ]
    check(lambda value: surrogate_key(value, value), "string", composite_key_cases)


def test_pluck_preserves_order_duplicates_and_nulls(check):
    elements = [{"name": "b"}, None, {"name": None}, {"name": "b"}]
    cases = [(elements, ["b", None, None, "b"]), (None, [])]
    check(lambda value: pluck(value, "name"), "array<struct<name string>>", cases)


def test_json_values_are_not_coerced_to_integers(spark, check):
    def extract_integer(text):
        return json_values.scalar_at(json_values.parse(spark, text), "n", "bigint")

    cases = [
        ('{"n": 5}', 5),
        ('{"n": 5.0}', None),
        ('{"n": "5"}', None),
        ('{"n": true}', None),
        ('{"n": 5} x', None),
    ]
    check(extract_integer, "string", cases)


def test_json_values_are_not_coerced_to_strings(spark, check):
    values = [
        ('"\\u00e9"', "é"),
        ('""', ""),
        ("5", None),
        ("1.5", None),
        ("true", None),
        ("[]", None),
        ("{}", None),
    ]
    cases = [(f'{{"n": {literal}}}', expected) for literal, expected in values]
    check(
        lambda text: json_values.scalar_at(
            json_values.parse(spark, text), "n", "string"
        ),
        "string",
        cases,
    )


def test_csv_fields_round_trip(check):
    rng = random.Random(1)
    cases = []
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        line = io.StringIO()
        csv.writer(
            line,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        cases.append((line.getvalue(), fields))
    check(
        split_fields,
        "string",
        [*cases, ('a"b', None), ('"a"b', None), ('"a', None), ('"a"",b', None)],
    )
