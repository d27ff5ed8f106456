"""Test the column functions against hand-computed values and Python's built-in parsers.

The malformed JSON in this module is synthetic test data.
"""

import datetime as dt
import json
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    map_keys,
    struct,
    transform,
    unix_seconds,
)

from fleetloom.functions import clock, geo, html, json_text, parsing


def evaluate_column(spark, column, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column).collect()]


INTEGER_CASES = {
    "16": 16,
    " +16 ": 16,
    "16.0": 16,
    "16.": 16,
    "1.6e1": 16,
    "160E-1": 16,
    "-0": 0,
    "0.0": 0,
    "5e-1": None,
    "100000000000000000000e-20": 1,
    "-1" + "0" * 400 + "e-398": -100,
    "0." + "0" * 400 + "25e402": 25,
    "-9.223372036854775808E+18": -(2**63),
    "1e18": 10**18,
    "1e99999999999999999999": None,
    "9223372036854775807.0": 2**63 - 1,
    "9007199254740993": 2**53 + 1,
    **dict.fromkeys(
        ["9223372036854775808", "0.5", "1e-30", "1e999", "1.00000000000000000000001"]
    ),
    **dict.fromkeys(
        [None, "", "nan", "\t16", "16\n", "1 6", "0x10", "16L", "１６", "-", "."]
    ),
}
DOUBLE_CASES = {
    "-119.25": -119.25,
    " .5": 0.5,
    "5e-1": 0.5,
    **dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "-1e999", "1d", "1f", "0x1p3", "12,5"]
    ),
}
DATE_CASES = {
    "04-NOV-23": dt.date(2023, 11, 4),
    " 4-nov-99 ": dt.date(2099, 11, 4),
    "29-Feb-24": dt.date(2024, 2, 29),
    **dict.fromkeys([None, "", "29-FEB-23", "004-NOV-23", "04-NOV-2023", "2023-11-04"]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "sql_type, cases",
    [("bigint", INTEGER_CASES), ("double", DOUBLE_CASES), ("date", DATE_CASES)],
)
def test_casts_strings_to_sql_types(spark, configure, ansi, sql_type, cases):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        dict(
            zip(cases, evaluate_column(spark, parsing.to_type("text", sql_type), cases))
        )
        == cases
    )


def test_numeric_parsing_matches_exact_arithmetic_on_random_strings(spark):
    rng = random.Random(2)
    texts = {
        "".join(rng.choices("0001259..eE+- ", k=rng.randint(1, 6)))
        for _ in range(40_000)
    }
    parsed_col = struct(parsing.to_integer("text"), parsing.to_double("text"))
    for text, actual in zip(texts, evaluate_column(spark, parsed_col, texts)):
        try:
            exact_value, float_value = Fraction(text), float(text)
        except ValueError:
            assert tuple(actual) == (None, None), text
            continue
        expected_int = (
            exact_value
            if exact_value.denominator == 1 and abs(exact_value) < 2**63
            else None
        )
        assert tuple(actual) == (
            expected_int,
            float_value if math.isfinite(float_value) else None,
        ), text


def test_int_overflow_returns_null(spark):
    texts = ["2147483647", "2147483648", "3e9"]
    assert evaluate_column(spark, parsing.to_integer("text", "int"), texts) == [
        2**31 - 1,
        None,
        None,
    ]


def test_distinguishes_missing_from_invalid_values(spark):
    texts = [None, "", "  ", " nAn ", "\t", "none"]
    assert (
        evaluate_column(spark, parsing.is_missing("text"), texts)
        == [True] * 4 + [False] * 2
    )


@pytest.mark.parametrize(
    "day, seconds, utc, hour, kind",
    [
        ("2023-11-03", 72_000, "2023-11-04 03:00", 20, "Weekday"),
        ("2023-11-03", 90_000, "2023-11-04 08:00", 1, "Saturday"),
        ("2023-11-05", 43_200, "2023-11-05 19:00", 11, "Sunday"),
        ("2023-03-12", 43_200, "2023-03-12 20:00", 13, "Sunday"),
        ("2023-11-06", -60, "2023-11-06 07:59", 23, "Sunday"),
        ("2099-01-01", 0, "2099-01-01 08:00", 0, "Weekday"),
    ],
)
def test_event_time_adds_elapsed_seconds_to_local_midnight(
    spark, day, seconds, utc, hour, kind
):
    event_time = clock.event_time(lit(dt.date.fromisoformat(day)), lit(seconds))
    columns = (
        unix_seconds(event_time),
        clock.local_hour(event_time),
        clock.day_type(event_time),
    )
    epoch_seconds = dt.datetime.fromisoformat(f"{utc}+00:00").timestamp()
    assert tuple(spark.range(1).select(*columns).first()) == (epoch_seconds, hour, kind)


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    pairs_df = spark.createDataFrame(
        [(0.0, 179.5, 0.0, -179.5), (10.0, 20.0, -10.0, -160.0), (5.0, 5.0, 5.0, 5.0)],
        ["a_latitude", "a_longitude", "latitude", "longitude"],
    )
    distances_m = [
        value for (value,) in pairs_df.select(geo.great_circle_m("a_")).collect()
    ]
    assert distances_m == pytest.approx([111_194.93, 20_015_086.8, 0.0])


def test_html_elements_ignore_case_attributes_and_comments(spark):
    markup = '<thead><TH a=">1">x</TH><!-- <td>no</td> --><td\nb=2><i>y</i> < 3</td ></thead>'
    cells = html.elements(html.strip_comments(col("text")), "td", "th")
    assert evaluate_column(spark, transform(cells, html.text_of), [markup]) == [
        ["x", "y < 3"]
    ]


INVALID = object()


def parse_strict_json(text, **hooks):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **hooks)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def json_texts():
    """Return valid JSON documents plus thousands of copies with one or two random mutations."""
    seed_documents = [
        '{"a": 1.50, "b": "x\\": 2.0, \\\\", "c": {"a": [1e3, "}"]}, "A": true}',
        ' {"b":-0,"a":1,"a":null}\n',
        '{"a": 201500011.0, "b": "caf\\u00e9 é"}',
        '[{"a": "]"}, "7", 7.0,\n null, [[]], "{}"]',
        "[]",
        "{}",
        "12",
        '{"c": [[{"a": 2.0}], {"b": [3.0]}], "a": 1.0, "d": {}, "b": 1E2}',
    ]
    rng = random.Random(5)
    tokens = [*"{}[],:\"\\' \n\t0.e-x", "", "", "NaN", "/**/", "\ufeff", "{}"]
    texts = list(seed_documents)
    for _ in range(6_000):
        text = rng.choice(seed_documents)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text = text[:index] + rng.choice(tokens) + text[index + rng.randint(0, 1) :]
        texts.append(text)
    return texts


def test_only_standard_json_is_accepted(spark, json_texts):
    checks = (json_text.is_json, json_text.is_object, json_text.is_array)
    actual = evaluate_column(
        spark, array(*(check(col("text")) for check in checks)), json_texts
    )
    for text, results in zip(json_texts, actual):
        value = parse_strict_json(text)
        assert results == [
            value is not INVALID,
            type(value) is dict,
            type(value) is list,
        ], text


def test_object_fields_preserves_original_values(spark, json_texts):
    actual = evaluate_column(
        spark, json_text.object_fields(col("text"), ["a", "b"]), json_texts
    )
    for text, fields in zip(json_texts, actual):
        value = parse_strict_json(text, parse_int=str, parse_float=str)
        assert (fields is not None) == (type(value) is dict), text
        for key in "ab" if fields else "":
            if isinstance(value.get(key), str | None):
                assert fields[key] == value.get(key), text


def test_object_members_preserves_all_keys(spark, json_texts):
    actual = evaluate_column(
        spark, map_keys(json_text.object_members(col("text"))), json_texts
    )
    for text, keys in zip(json_texts, actual):
        pairs = parse_strict_json(text, object_pairs_hook=tuple)
        assert keys == (
            [key for key, _ in pairs] if type(pairs) is tuple else None
        ), text


def test_array_elements_matches_python_parser(spark, json_texts):
    texts = [*json_texts, '["7", null, ' + "[" * 40 + "]" * 40 + "]"]
    actual = evaluate_column(spark, json_text.array_elements(col("text")), texts)
    for text, elements in zip(texts, actual):
        value = parse_strict_json(text)
        parsed = elements and [json.loads(element) for element in elements]
        assert parsed == (value if type(value) is list else None), text


def test_large_json_does_not_cause_regex_stack_overflow(spark):
    record = json.dumps(
        {"b": '\\"' * 100_000, **{f"k{i}": "v" for i in range(20_000)}, "a": 1.25}
    )
    elements = json_text.array_elements(col("text"))
    last_field = json_text.object_fields(element_at(elements, -1), ["a"])["a"]
    assert evaluate_column(
        spark, last_field, ["[" + "0," * 200_000 + record + "]"]
    ) == ["1.25"]
