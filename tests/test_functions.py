import json
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from featureloom import schemas
from featureloom.functions import json_values, money, numbers, times
from featureloom.functions.python_literals import parse_object
from featureloom.operators.rows import create_literal_df
from featureloom.schemas import NUMBER, TEXT, TIME


def make_single_column_df(spark, data_type, inputs):
    return create_literal_df(
        spark, [[value] for value in inputs], schemas.build_schema(x=data_type)
    )


def apply(spark, column_fn, data_type, inputs):
    return dict(
        make_single_column_df(spark, data_type, inputs)
        .select("x", column_fn(F.col("x")))
        .collect()
    )


def test_safe_ratio_rounds_exact_quotient_half_even(spark):
    pairs_df = spark.range(60 * 400).selectExpr("id % 60 AS part", "id DIV 60 AS whole")
    for numerator, denominator, ratio in pairs_df.select(
        "*", numbers.safe_ratio(F.col("part"), F.col("whole"))
    ).collect():
        assert ratio == (
            float(round(Fraction(numerator, denominator), 4)) if denominator else 0.0
        )


def test_money_rounds_half_even_for_features_and_half_up_for_labels(spark):
    def compute_rounded_totals(price):
        terms = list(money.split_sum_terms(price, 1).values())
        return F.array(money.total(terms), money.total(terms, F.round))

    expected = {
        0.125: [0.12, 0.13],
        2.675: [2.68, 2.68],
        -1.005: [-1.0, -1.01],
        1e20: [1e20, 1e20],
        float("inf"): [0.0, 0.0],
        None: [0.0, 0.0],
    }
    assert apply(spark, compute_rounded_totals, NUMBER, expected) == expected


def test_iso_timestamps_are_parsed_strictly(spark):
    noon = datetime(2025, 9, 28, 12)
    expected = {
        "2025-09-28T12:00:00": noon,
        "2025-09-28T12:00:00Z": noon,
        "2025-09-28T14:00:00+02:00": noon,
        "2025-09-28T11:30:00-00:30": noon,
        "2025-09-28T12:00:00.5": noon.replace(microsecond=500000),
        "2025-09-28T12:00:00.1234569999Z": noon.replace(microsecond=123456),
    } | dict.fromkeys(
        [
            "2025",
            "2025-09-28",
            "2025-09-28 12:00:00",
            "2025-09-28T12:00",
            "2025-09-28T12:00:00\n",
            "2025-09-28T12:00:00+0200",
            "2025-09-28T12:00:00+24:00",
            "2025-09-28T24:00:00",
            "2025-02-30T12:00:00",
            "0000-01-01T00:00:00",
            "9999-12-31T23:00:00-05:00",
            "",
        ]
    )
    assert apply(spark, times.parse_iso, TEXT, expected) == expected


@pytest.fixture(params=["UTC", "Pacific/Chatham"])
def any_zone(request, spark):
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_time_functions_ignore_session_time_zone(spark, any_zone):
    dst_gap_ts = datetime(2025, 9, 28, 3, 10, 0, 120)
    timestamps = [
        dst_gap_ts,
        datetime(1969, 12, 31, 23, 59, 58, 250000),
        datetime(9999, 1, 1),
    ]
    x = F.col("x")
    result_df = make_single_column_df(spark, TIME, timestamps).select(
        x,
        times.to_micros(x),
        times.from_micros(times.to_micros(x)),
        times.hour_start(x),
        times.format_iso(x),
    )
    for ts, micros, round_trip_ts, hour_start, iso_string in result_df.collect():
        assert micros == (ts - datetime(1970, 1, 1)) // times.MICROSECOND
        assert round_trip_ts == ts
        assert hour_start == ts.replace(minute=0, second=0, microsecond=0)
        assert iso_string == ts.isoformat(timespec="microseconds") + "+00:00"


def test_timezone_aware_literal_is_converted_to_utc(spark):
    aware_ts = datetime(2025, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.instant(aware_ts)).first()[0] == datetime(
        2025, 1, 1, 12
    )


def test_json_parsing_requires_exactly_one_object(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a"',
    ]
    expected = {
        ' {"z":1,"a":{"c":2,"b":null}}\n': '{"a":{"b":null,"c":2},"z":1}',
        '{"a":1,"a":"last"}': '{"a":"last"}',
    } | dict.fromkeys([*malformed, "[{}]", "null", "1", "", None])
    parsed_df = json_values.with_json_object(
        make_single_column_df(spark, TEXT, expected), F.col("x"), "value"
    )
    assert dict(parsed_df.select("x", F.to_json("value")).collect()) == expected


def test_as_number_does_not_coerce_strings(spark):
    expected = {
        "3": 3.0,
        "0.1": 0.1,
        "-2.5e-7": -2.5e-7,
        "0.30000000000000004": 0.1 + 0.2,
        "1e999": float("inf"),
    }
    expected |= dict.fromkeys(['"3"', '"Infinity"', "true", "null", "[3]"])
    assert (
        apply(spark, lambda x: json_values.as_number(F.parse_json(x)), TEXT, expected)
        == expected
    )


def test_as_whole_number_accepts_only_integral_values_in_long_range(spark):
    expected = {
        "3": 3,
        "3.0": 3,
        "300.00": 300,
        "3e2": 300,
        "-0.0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        ["3.5", "35e-1", str(2**63), "1e30", '"3"', "true", "null", "[3]"]
    )
    assert (
        apply(
            spark,
            lambda x: json_values.as_whole_number(F.parse_json(x)),
            TEXT,
            expected,
        )
        == expected
    )


def test_python_literals_are_converted_to_json_without_executing_code(spark, tmp_path):
    content = {
        "note": 'it\'s "True" {None}\\\n贈\x07',
        "list": [1, -2.5, None, {"on": True}],
    }
    # The code injection attempt is synthetic test data.
    malicious_input = f"{{'a': open({str(tmp_path / 'touched')!r}, 'w')}}"
    invalid_inputs = [
        malicious_input,
        "{1: 'a'}",
        "{'a': (1,)}",
        "{'a': b'x'}",
        "{'a': 1e999}",
        "{'a'}",
        "['a']",
        "{'cut",
    ]
    converted = apply(
        spark,
        lambda text: parse_object(text)["repaired_json"],
        TEXT,
        [repr(content), *invalid_inputs, None],
    )
    assert json.loads(converted.pop(repr(content))) == content
    assert set(converted.values()) == {None}
    assert not (tmp_path / "touched").exists()
