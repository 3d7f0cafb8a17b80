from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from feedtide.functions.numbers import read_flag, read_integer, read_number
from feedtide.functions.text import terms, tokens, words
from feedtide.functions.times import midnight, utc_date, utc_hour, window_start
from tests.compare import collect_dicts
from tests.feed import at

BEFORE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
CASES = {
    tokens: {
        None: None,
        "": [""],
        " \t": [],
        "a  b ": ["a", "b"],
        "\n a": ["", "a"],
        "A,\x0ba\x0c\ra": ["A,", "a", "a"],
        "a\xa0b\u2003\x85": ["a\xa0b\u2003\x85"],
    },
    words: {"": [], " a\tb ": ["a", "b"]},
    terms: {"It's 2 Été!": ["it", "s", "2", "été"]},
    read_flag: {
        "true": True,
        "TrUe": True,
        "true\n": False,
        "1": False,
        "yes": False,
        None: False,
    },
    read_number: {
        "1.5": 1.5,
        "-2E3": -2000.0,
        ".5": 0.5,
        "NaN": None,
        "1e999": None,
        "1d": None,
        "": None,
    },
    read_integer: {
        "12": 12,
        "1.2E1": 12,
        "12.5": None,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
        "x": None,
    },
    window_start: {
        at(0): at(0),
        at(499.999999): at(0),
        at(500): at(500),
        BEFORE_EPOCH: datetime(1969, 12, 31, 23, 51, 40, tzinfo=UTC),
    },
    utc_date: {
        at(14_399.9): date(2024, 1, 23),
        at(14_400): date(2024, 1, 24),
        BEFORE_EPOCH: date(1969, 12, 31),
    },
    utc_hour: {at(0): 20, at(-1): 19, BEFORE_EPOCH: 23},
    midnight: {date(2024, 1, 24): at(14_400)},
}


@pytest.mark.parametrize("function", CASES)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.range(1).select(
        F.explode(F.lit(list(CASES[function]))).alias("given")
    )
    results = collect_dicts(input_df.withColumn("result", function(F.col("given"))))
    assert {row["given"]: row["result"] for row in results} == CASES[function]
