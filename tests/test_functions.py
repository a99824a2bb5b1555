"""Tests for column expressions, using hand-picked cases and random inputs checked against plain Python.

All inputs are synthetic, and many are deliberately malformed.
"""

import ast
import csv
import datetime
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, create_df, rows
from tillcast.functions import dates, lists, numbers, text

WHITE_SPACE = "\t\n\v\f\r" + "".join(filter(str.isspace, map(chr, range(0x20, 0x3001))))


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = create_df(spark, f"row_no int, cell {data_type}", enumerate(cases))
        results = collect_column(
            input_df.withColumn("result", expression(F.col("cell"))), "result"
        )
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_strip_removes_only_unicode_whitespace(check):
    cases = {f"{space}a b{space}": "a b" for space in WHITE_SPACE}
    check(
        text.strip,
        cases | {"": "", "\t": "", "\u200bא": "\u200bא", "à": "à", None: None},
    )


def test_truthy_handles_strings_numbers_and_booleans(check):
    check(
        text.truthy,
        {
            " Yes ": True,
            "t": True,
            "TRUE": True,
            "1": True,
            "1.0": False,
            "2": False,
            None: False,
        },
    )
    check(
        text.truthy,
        {1.0: True, 1.9: True, 2.0: False, 0.9: False, math.inf: False, None: False},
        "double",
    )
    check(text.truthy, {True: True, False: False, None: False}, "boolean")


def test_recode_replaces_only_exact_matches(check):
    check(
        lambda col: text.recode(col, {"a": "A"}),
        {"a": "A", "a, b": "a, b", " a": " a", None: None},
    )


def test_category_from_text_drops_trailing_colours_and_sizes(check):
    check(
        text.category_from_text,
        {
            "red t-SHIRT Blue XL, cotton": "Red T-shirt",
            "towel 50×70": "Towel",
            "shoe 42.5": "Shoe 42.5",
            "cream 1.5l": None,
            " écharpe\t BRODÉE One-Size": "Écharpe Brodée",
            "blue " * 5000 + "hat red": "Blue " * 5000 + "Hat",
            ", hat": None,
            None: None,
        },
    )


def test_list_elements(check):
    check(
        lists.list_elements,
        {
            "['a', \"b\", 12]": ["a", "b", "12"],
            "[' a, b]', '', \"it's\", -3]": [" a, b]", "", "it's", "-3"],
            "a, ,b": ["a", "b"],
            "12": ["12"],
            "[1, 2": ["[1", "2"],
            "[1, None]": ["[1", "None]"],
            " [ ]\u00a0": [],
            str(list(range(50_000))): [str(number) for number in range(50_000)],
            None: [],
        },
    )


def test_flatten_list_and_distinct_pieces(check):
    check(
        lists.flatten_list,
        {
            "['a', ' ', 'a']": "a, a",
            "[7]": "7",
            "[]": None,
            " a,b\t": "a,b",
            " ": None,
            None: None,
        },
    )
    check(
        lists.distinct_pieces,
        {"b, a,b,,A": "b, a, A", " a b ": "a b", ",": None, "": None, None: None},
    )


def test_list_functions_match_python_on_random_inputs(check):
    rng = random.Random(3)
    tokens = [
        "'online'",
        '" Online\u00a0"',
        "'a,online'",
        "\"'online'\"",
        "''",
        "12",
        "'[x]'",
        "online",
        "'a",
        " ",
        "]",
    ]
    inputs = {
        rng.choice(["[", "[", " [ ", ""])
        + rng.choice([",", " , "]).join(rng.choices(tokens, k=rng.randint(0, 3)))
        + rng.choice(["]", "]", "]\t", ""])
        for _ in range(3000)
    }

    def parse_list(raw):
        normalized = re.sub(r"\s", "", re.sub(r"""'[^']*'|"[^"]*"|\d+""", "0", raw))
        is_literal = re.fullmatch(r"\[(0(,0)*)?\]", normalized)
        return (
            [str(value) for value in ast.literal_eval(raw.strip())]
            if is_literal
            else None
        )

    def tokenize(raw):
        elements = raw.split(",") if parse_list(raw) is None else parse_list(raw)
        return [element.strip() for element in elements if element.strip()]

    check(
        lists.list_elements,
        {
            raw: tokenize(raw) if parse_list(raw) is None else parse_list(raw)
            for raw in inputs
        },
    )
    flattened = {
        raw: (raw.strip() if parse_list(raw) is None else ", ".join(tokenize(raw)))
        or None
        for raw in inputs
    }
    check(lists.flatten_list, flattened)
    contains_online = {raw: "online" in map(str.lower, tokenize(raw)) for raw in inputs}
    check(
        lambda col: lists.list_contains(col, "online"),
        contains_online | {"onlıne": False, None: False},
    )


def test_parse_count_and_amount(check):
    max_long = 2**63 - 1
    check(
        numbers.parse_count,
        {
            "3": 3,
            " 3.0\t": 3,
            "-1": -1,
            "+7": 7,
            f"{max_long}.0": max_long,
            f"{max_long + 1}": None,
        },
    )
    check(
        numbers.parse_count,
        dict.fromkeys(["2.5", "two", "1e2", "9 pcs", "-", "", None]),
    )
    check(numbers.parse_amount, {"-1249.9": -1249.9, " 5 ": 5.0})
    check(numbers.parse_amount, dict.fromkeys(["1,200.5", "NaN", "1d", "9" * 400]))


def test_parse_timestamp_ignores_session_time_zone(check):
    check(
        dates.parse_timestamp,
        {
            "2024-02-29": datetime.datetime(2024, 2, 29),
            " 2024-03-10T02:30:00\u00a0": datetime.datetime(2024, 3, 10, 2, 30),
            "1710037800123": datetime.datetime(2024, 3, 10, 2, 30, 0, 123000),
        }
        | dict.fromkeys(
            [
                "2023-02-29",
                "2022-06-11 25:61:00",
                "2022-06-11 23:59:60",
                "0000-01-01",
                "2024-01",
                "now",
                None,
            ]
        ),
    )


def test_rounding_is_half_even_on_scaled_double(check):
    check(
        lambda col: numbers.round_half_even(col, 2),
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01},
        "double",
    )
    check(
        lambda col: numbers.amount_per_item(F.lit(10.0), col),
        {4: 2.5, 3: 3.33, 0: None, None: None},
        "bigint",
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    amounts_df = create_df(
        spark, "amount double", [(0.1,)] * 1000 + [(1e9,), (0.0001,), (-1e9,), (None,)]
    )
    assert {
        amounts_df.repartition(n).agg(numbers.money_sum("amount")).first()[0]
        for n in (1, 7)
    } == {100.0001}
    assert (
        amounts_df.filter("amount IS NULL").agg(numbers.money_sum("amount")).first()[0]
        == 0
    )
