"""Table-driven tests for column expressions. The malformed inputs are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sinh

from closebook.functions import dates, keys, measures, parsing
from closebook.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from closebook.sources.literals import create_local_df
from tests.building import at, settings
from tests.comparing import to_sorted_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def assert_maps(request, spark):
    """Assert that an expression maps each key of a dictionary to its value."""

    def check(expression, cases, data_type=STRING):
        df = create_local_df(spark, schema(case=INT, value=data_type), enumerate(cases))
        results = to_sorted_tuples(
            df.repartition(2).select("case", expression(col("value")))
        )
        assert dict(zip(cases, (result for _, result in results), strict=True)) == cases

    session_conf = {
        "spark.sql.ansi.enabled": request.param,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with settings(spark, session_conf):
        yield check


def test_parse_double_accepts_only_finite_decimal_strings(assert_maps):
    valid_cases = {
        "1234.56": 1234.56,
        "0": 0.0,
        " 12 ": 12.0,
        "+.5": 0.5,
        "-2.e2": -200.0,
        "\t1\n": 1.0,
    }
    invalid_inputs = [
        "",
        "-",
        None,
        "1,234",
        "1d",
        "0x1p3",
        "1_000",
        "nan",
        "Infinity",
        "1e400",
        ".",
        "१२",
    ]
    assert_maps(parsing.parse_double, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_double_matches_python_float_on_short_strings(assert_maps):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07.+-e dx", repeat=length)
    ]
    assert_maps(parsing.parse_double, {text: try_parse_float(text) for text in texts})


def test_parse_long_truncates_toward_zero_and_returns_null_on_overflow(assert_maps):
    valid_cases = {
        "1000000": 10**6,
        "1.5e6": 1_500_000,
        "-1.9": -1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = ["-", None, "1e30", "-1e30", "9223372036854775808", "-1e400"]
    assert_maps(parsing.parse_long, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_parse_date_accepts_only_two_formats(assert_maps):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "29-Feb-2024", "29-FEB-2024"], date(2024, 2, 29)
    )
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "29/02/2024",
        "29-February-2024",
        "0000-01-01",
    ]
    assert_maps(parsing.parse_date, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_quote_date_is_parsed_without_timezone_conversion(assert_maps):
    invalid_inputs = [
        "30-Dec-2011",
        "30-Dec-2011 24:00:00",
        "30-Dec-2011 10:00:00 IST",
        None,
    ]
    cases = {
        "30-Dec-2011 23:59:59": date(2011, 12, 30),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(parsing.parse_date_of_time, cases)


def test_parse_instant_requires_utc_offset(assert_maps):
    valid_inputs = [
        "2024-03-11T10:00:00.5Z",
        "2024-03-11T15:30:00.500+05:30",
        "2024-03-11T09:00:00.5-0100",
    ]
    invalid_inputs = ["2024-03-11T10:00:00", "2024-03-11", "2024-13-11T10:00:00Z"]
    cases = {
        **dict.fromkeys(valid_inputs, at("2024-03-11T10:00:00.5")),
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps(parsing.parse_instant, cases)


def test_only_strict_json_objects_are_parsed(assert_maps):
    valid_cases = {
        '{"a": 1}': "1",
        ' {"a": "x", "a": "y"}\n': "y",
        '{"corrupt": 1, "a": "z"}': "z",
    }
    invalid_inputs = [
        '{"a": 1} x',
        '{"a": 1}]}',
        '{"a": 1,}',
        '{"a": NaN}',
        "{'a': 1}",
        '[{"a": 1}]',
    ]
    cases = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert_maps(lambda text: parsing.parse_object(text, "a: string")["a"], cases)


def test_parse_object_rejects_json_envelope_injection(assert_maps):
    suffixes = [
        *['],"x":[1', '],"closed":true} <html>', ',{"a": 2}', '],"parts":[{},{"a": 2}'],
        ',{"_seal":"1"}]} <html>',
    ]
    cases = {
        '{"a": 1, "_seal": []}': "1",
        **{'{"a": 1}' + suffix: None for suffix in suffixes},
    }
    assert_maps(lambda text: parsing.parse_object(text, "a: string")["a"], cases)


def test_normalize_symbol_trims_only_spaces_and_applies_unicode_uppercase(assert_maps):
    cases = {
        " m&m ": "M&M",
        "a\t": "A\t",
        "a\xa0": "A\xa0",
        "  ": "",
        "straße": "STRASSE",
        "i": "I",
    }
    assert_maps(keys.normalize_symbol, {**cases, None: None})


def test_surrogate_keys_are_stable_and_distinguish_null_from_empty(assert_maps):
    single_column_cases = {
        None: "f14cc5cdce0420f4a5a6b6d9d7b85f39",
        "": "d41d8cd98f00b204e9800998ecf8427e",
    }
    assert_maps(keys.surrogate_key, single_column_cases)
    composite_cases = {"AAA": "9899afb4d9784a584cc1450ca6001744"}
    assert_maps(
        lambda symbol: keys.surrogate_key(symbol, lit(date(2024, 1, 1))),
        composite_cases,
    )


def test_daily_return_requires_nonzero_previous_close(assert_maps):
    cases = {
        99.0: 1.0101,
        80.0: 25.0,
        -100.0: -200.0,
        0.0: None,
        None: None,
        512.0: -80.4688,
    }
    assert_maps(
        lambda prev_close: measures.daily_return(lit(100.0), prev_close), cases, DOUBLE
    )


def test_round_to_four_places_matches_spark_round(spark):
    id_col = col("id")
    values = [id_col / 20_000, id_col / 7e5, sinh(id_col / 5000), id_col * 1e304]
    df = spark.range(-200_000, 200_000).select(
        explode(array(*values, lit(float("nan"))))
    )
    actual = measures.round_to_places(col("col"), 4)
    expected = F.round("col", 4)
    assert df.filter(actual.cast("string") != expected.cast("string")).count() == 0


def test_request_window_looks_back_365_days_even_across_leap_day(assert_maps):
    cases = {date(2024, 1, 15): "15-01-2023", date(2024, 4, 1): "02-04-2023"}
    assert_maps(
        lambda run_date: dates.request_window(run_date)["from_date"], cases, DATE
    )


def test_timestamp_and_date_conversions_use_utc(assert_maps):
    assert_maps(dates.at_run_time, {date(2024, 1, 15): at("2024-01-15T13:30")}, DATE)
    cases = {
        at("2024-01-15T23:59"): date(2024, 1, 15),
        at("1969-12-31T23:59"): date(1969, 12, 31),
    }
    assert_maps(dates.utc_date, cases, TIMESTAMP)
