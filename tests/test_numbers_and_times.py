import random
from datetime import datetime

from pyspark.sql.functions import lit

from streamtally.functions import numeric, times
from tests.brute_force.basics import percent
from tests.comparing import assert_rows
from tests.frames import evaluate_column_function, create_df

TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30, 0, 80_000),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59, 1),
]


def test_percentages_are_exact_and_round_half_to_even(spark):
    pairs = [
        (part, total) for total in [*range(130), 400, 2000] for part in range(total + 1)
    ]
    pairs += [(10**14 + delta, 16 * 10**14) for delta in (-1, 0, 1)]
    df = create_df(spark, pairs, "part bigint, whole bigint")
    result_df = df.withColumn("pct", numeric.safe_percent("part", "whole"))
    assert_rows(result_df, [(*pair, percent(*pair)) for pair in pairs])
    assert (percent(1, 16), percent(3, 16), percent(0, 0)) == (6.2, 18.8, 0.0)


def test_bar_lengths_round_half_to_even(spark):
    def make_scaler(max_value):
        return lambda value: numeric.scale_to(value, lit(max_value), 40)

    assert evaluate_column_function(
        spark, make_scaler(16), [0, 1, 3, 16], "bigint"
    ) == [0, 2, 8, 40]
    assert evaluate_column_function(spark, make_scaler(0), [0], "bigint") == [0]


def test_floor_division_is_exact_beyond_double_precision(spark):
    values = [-11, -10, -1, 0, 9, 2**62 + 19]
    quotients = evaluate_column_function(
        spark, lambda value: numeric.floor_div(value, 10), values, "bigint"
    )
    assert quotients == [value // 10 for value in values]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = ["150.2", " +1.5e2 ", "-.5", "5.", "007", "1E-2"]
    invalid = [
        "150.2F",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "1,2",
        "1 2",
        ".",
        "١",
        "",
        None,
    ]
    parsed = evaluate_column_function(spark, numeric.parse_decimal, valid + invalid)
    assert parsed == [float(text) for text in valid] + [None] * len(invalid)


def test_iso_formatting_and_parsing_ignore_session_time_zone(spark):
    iso_seconds = [ts.isoformat(timespec="seconds") + "+00:00" for ts in TIMESTAMPS]
    iso_micros = [ts.isoformat() for ts in TIMESTAMPS]
    assert (
        evaluate_column_function(spark, times.iso_seconds, TIMESTAMPS, "timestamp_ntz")
        == iso_seconds
    )
    assert (
        evaluate_column_function(spark, times.iso_micros, TIMESTAMPS, "timestamp_ntz")
        == iso_micros
    )
    assert (
        evaluate_column_function(spark, times.parse_iso_time, iso_micros) == TIMESTAMPS
    )


def test_time_arithmetic_ignores_session_time_zone(spark):
    def evaluate_on_timestamps(column_fn):
        return evaluate_column_function(spark, column_fn, TIMESTAMPS, "timestamp_ntz")

    assert (
        evaluate_on_timestamps(lambda ts: times.from_micros(times.to_micros(ts)))
        == TIMESTAMPS
    )
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS]
    assert (
        evaluate_on_timestamps(lambda ts: times.floor_time(ts, times.MICROS_PER_HOUR))
        == hours
    )


def test_doubles_format_as_shortest_round_trip_string(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        100.0,
        150.2,
        1e-4,
        9.9e-5,
        1e16 - 2,
        1e16,
        2e23,
        1e23,
        5e-324,
        1.7e308,
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-30, 30) for _ in range(3000)]
    assert evaluate_column_function(
        spark, numeric.shortest_text, values, "double"
    ) == list(map(repr, values))
