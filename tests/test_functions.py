"""Tests for column expressions on typical values and edge cases."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockflow.functions import codes, months, text, wages
from stockflow.functions.columns import row_hash
from stockflow.functions.movements import is_release, movement_label, release_label
from tests.tables import create_df, movement

# The malformed and mis-encoded strings are synthetic test data.
CASES = {
    wages.wage_cents: {
        "1.500,00": 150000,
        "2000,50": 200050,
        ",50": 50,
        "-10,00": -1000,
        "1412,5": 141250,
        "1412": 141200,
        "1.412": 141200,
        "1,005": 101,
        "-1,005": -101,
        "1,00499999999": 100,
        "999999999999,99": 10**14 - 1,
        "999999999999,995": None,
        "1412.50": None,
        "14.12,00": None,
        " 1,00": None,
        "1,00\n": None,
        "1,": None,
        "-": None,
        "": None,
        "abc": None,
        None: None,
    },
    wages.literal_wage_cents: {
        "1.500,00": 150000,
        "1412,5": 14125,
        "1412": 1412,
        "1412.50": 141250,
        " +1,00 ": 100,
        "0" * 30 + "1": 1,
        "1" + "0" * 14: None,
        "1 0": None,
        "1e3": None,
        ",": None,
        None: None,
    },
    text.to_integer: {
        "07": 7,
        " -1 ": -1,
        "+3": 3,
        "999999999": 999999999,
        "1000000000": None,
        "7.0": None,
        "\t7": None,
        "7\n": None,
        "٧": None,
        "": None,
    },
    text.field_to_integer: {
        '"07"': 7,
        '" 1 "': 1,
        "1": 1,
        '"1': None,
        '""': None,
        '""1""': None,
    },
    text.split_fields: {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"c ""d;""";': ['"a;b"', '"c ""d;"""', ""],
        "": [""],
    },
    text.unquote: {'"a ""b"""': 'a "b"', '""': "", 'a"b': 'a"b', " a ": " a "},
    text.repair_encoding: {
        "\ufffd\ufffdgua, \ufffd\ufffdgua": "Água, Água",
        "\ufffdgua": "\ufffdgua",
    },
    codes.municipality_code: {
        "3300100": 330010,
        "330010": 330010,
        "0330010": 33001,
        "33001 7": 33001,
        "-1": -1,
        "33001\t": None,
        "3e5": None,
        "ignorado": None,
        "": None,
    },
    codes.education_code: {
        "7": 7,
        "07": 7,
        " 5": 5,
        "80": 80,
        "-1": 99,
        "-01": 99,
        "n/d": None,
    },
    codes.sex_code: {"1": 1, "2": 3, "-1": 9, "9": None, "2 ": None, None: None},
    codes.race_code: {
        "1": 5,
        "2": 1,
        "4": 2,
        "6": 4,
        "8": 3,
        "9": 9,
        "-1": 6,
        "99": None,
    },
    codes.state_of: {
        330010: 33,
        9999: 0,
        -1: -1,
        -10000: -1,
        2**63 - 1: (2**63 - 1) // 10000,
    },
    months.is_month: {
        202201: True,
        202212: True,
        202213: False,
        202200: False,
        2012: False,
    },
}


def evaluate_expression(spark, expression, values, column_name="value") -> list:
    df = spark.createDataFrame(pa.table({column_name: list(values)}))
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_expression(spark, function):
    expected = CASES[function]
    assert (
        dict(zip(expected, evaluate_expression(spark, function("value"), expected)))
        == expected
    )


def test_movement_label_defaults_to_separation_and_preserves_null(spark):
    labels = evaluate_expression(
        spark, movement_label(), [1, -1, 0, 2, None], "saldo_movimentacao"
    )
    assert labels == ["Admitido", "Demitido", "Demitido", "Demitido", None]


def test_periods_are_split_without_validation(spark):
    df = spark.createDataFrame(
        pa.table({"value": [202213, 20221, 2022011, 2023, -5, None]})
    )
    periods = df.select(months.format_period("value").alias("period"))
    expected = [
        (2022, 13),
        (2022, 1),
        (2022, 1),
        (2023, None),
        (-5, None),
        (None, None),
    ]
    assert periods.select(*months.split_period("period")).collect() == expected


def test_sum_cents_is_exact_beyond_bigint_range(spark):
    max_cents = 10**14 - 1
    cents = F.when(F.col("id") == 0, -12_345_678_901).otherwise(max_cents)
    result = spark.range(200_001).agg(wages.sum_cents_as_decimal(cents)).first()[0]
    assert result == Decimal(200_000 * max_cents - 12_345_678_901) / 100


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame(pa.table({"a": [1, None], "b": [None, 1]}))
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2


def test_releases_are_selected_by_label(spark):
    rows = [
        movement(feed=feed, ano_mes=m)
        for feed in ("mov", "exc")
        for m in (202201, 202202)
    ]
    labels = {"mov-202201", "exc-202202"}
    filtered_df = (
        create_df(spark, "movements", rows)
        .filter(is_release(labels))
        .select(release_label())
    )
    assert {row[0] for row in filtered_df.collect()} == labels
