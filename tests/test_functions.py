"""Tests for column expressions against hand-computed values and Python's exact arithmetic."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from fractions import Fraction

from pyspark.sql.functions import col

from tests.comparing import collect_records
from tests.rows import make_df
from tickledger.functions import money, parsing, payloads, utc
from tickledger.sources.schemas import BIGINT, STRING, struct_of


def applied(spark, column_fn, input_type, inputs) -> dict:
    """Apply a column function to each input and return a mapping of input to result."""
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in inputs])
    results = collect_records(input_df.select(column_fn(col("value")).alias("result")))
    return {value: row["result"] for value, row in zip(inputs, results, strict=True)}


def test_parse_decimal_handles_sign_exponent_and_padding(spark):
    expected = {
        "12.5": Decimal("12.5"),
        "  -7 ": Decimal(-7),
        "+.5": Decimal("0.5"),
        "5.": Decimal(5),
        "1.25E2": Decimal(125),
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.000049999": Decimal(1),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "0" * 2000 + "3": Decimal(3),
        "0." + "3" * 2000: Decimal("0.3333"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
    }
    assert applied(spark, parsing.parse_decimal, "string", expected) == expected


def test_parse_decimal_returns_null_for_invalid_input(spark):
    malformed = [
        None,
        "",
        " ",
        ".",
        "abc",
        "NaN",
        "Infinity",
        "12,5",
        "$12.5",
        "1 2",
        "1e",
        "1d",
    ]
    too_large = ["9" * 24, "99999999999999.99995", "1e999999999"]
    accepted_by_plain_cast = ["١٢", "\t1", "1\n"]
    inputs = malformed + too_large + accepted_by_plain_cast
    assert applied(spark, parsing.parse_decimal, "string", inputs) == dict.fromkeys(
        inputs
    )


def test_parse_decimal_matches_python_decimal_on_random_input(spark):
    rng = random.Random(3)
    inputs = ["".join(rng.choices("000155999..eE+-", k=i % 12)) for i in range(20_000)]

    def parse_with_python(text):
        try:
            return Decimal(text).quantize(
                money.TICK, ROUND_HALF_UP, Context(money.PRICE.precision)
            )
        except InvalidOperation:
            return None

    expected = {text: parse_with_python(text) for text in inputs}
    assert applied(spark, parsing.parse_decimal, "string", expected) == expected


def test_parse_instant_defaults_to_utc_in_any_session_timezone(spread):
    noon = datetime(2025, 2, 3, 12, tzinfo=UTC)
    expected = {
        "2025-02-03T12:00:00+00:00": noon,
        "2025-02-03 12:00:00": noon,
        " 2025-02-03T12:00Z ": noon,
        "2025-02-03T17:30:00+05:30": noon,
        "2025-02-03T07:00:00-0500": noon,
        "2025-02-03T14:00:00+02": noon,
        "2025-02-03T12:00:00.123456999Z": noon.replace(microsecond=123456),
        "2025-02-03": noon.replace(hour=0),
    }
    assert applied(spread, parsing.parse_instant, "string", expected) == expected


def test_parse_instant_returns_null_for_invalid_input(spark):
    out_of_range = ["2025-02-30", "2025-13-01T00:00:00Z", "2025-02-03T25:00:00Z"]
    inputs = [
        None,
        "",
        "now",
        "2025",
        "12:00:00",
        "03/02/2025",
        "2025-02-03 12:00 CET",
        *out_of_range,
    ]
    assert applied(spark, parsing.parse_instant, "string", inputs) == dict.fromkeys(
        inputs
    )


def test_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    pairs = [(1, 8), (-1, 8), (1, -8), (1_249_996, 10_000_000), (5, 0), (10**30, 3)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 400)) for _ in range(300)]
    input_df = make_df(spark, "a decimal(38,0), b decimal(38,0)", pairs)

    def compute_expected_ratio(a, b):
        hundredths = int(abs(Fraction(100 * a, b)) + Fraction(1, 2))
        return Fraction(hundredths if a * b > 0 else -hundredths, 100)

    results = collect_records(
        input_df.select(money.ratio(col("a"), col("b"), 2).alias("ratio"))
    )
    assert [row["ratio"] for row in results] == [
        compute_expected_ratio(a, b) if b else None for a, b in pairs
    ]


def test_nearest_price_rounds_exact_binary_value_of_double(spark):
    rng = random.Random(2)
    numbers = [
        0.0,
        5.03125,
        5.09375,
        -5.03125,
        1.00005,
        2.00005,
        0.99995,
        1e-300,
        9e13 + 0.5,
    ]
    numbers += [float(f"{rng.uniform(-900, 900):.4f}5") for _ in range(500)]
    expected = {number: Decimal(number).quantize(money.TICK) for number in numbers}
    expected |= {1e14: None, -1e300: None, None: None}
    assert applied(spark, money.nearest_price, "double", expected) == expected


def test_whole_number_truncates_and_returns_null_on_overflow(spark):
    expected = {
        7.9: 7,
        -7.9: -7,
        2.0**62: 2**62,
        2.0**63: None,
        -1e19: None,
        None: None,
    }
    assert applied(spark, parsing.whole_number, "double", expected) == expected


def test_dates_weeks_and_iso_strings_use_utc_in_any_session_timezone(spread):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 120000, tzinfo=UTC)
    monday = datetime(2025, 3, 10, tzinfo=UTC)
    before_epoch = utc.EPOCH - utc.SECOND / 10**6
    timestamps = [sunday_night, monday, before_epoch]
    assert applied(spread, utc.utc_date, "timestamp", timestamps) == {
        ts: ts.date() for ts in timestamps
    }
    week_starts = applied(spread, utc.utc_monday, "timestamp", timestamps)
    assert list(week_starts.values()) == [
        date(2025, 3, 3),
        date(2025, 3, 10),
        date(1969, 12, 29),
    ]
    iso_strings = applied(spread, utc.iso_text, "timestamp", timestamps)
    assert iso_strings == {ts: ts.isoformat() for ts in timestamps}


def test_payload_must_be_exactly_one_json_object(spark):
    # The malformed payloads are synthetic.
    invalid_json = [
        b"",
        b" ",
        b"text",
        b'{"a":',
        b'{"a":1} x',
        b"{}{}",
        b"{},{}",
        b"{}]",
        b"{'a':1}",
    ]
    expected = {
        **dict.fromkeys(
            [None, b"{}", b' \n{"a": [1, {"b": null}]}\t', b'{"a":1,"a":2}']
        ),
        **dict.fromkeys([b"\xff", b'{"a":"\xc3"}'], "invalid_utf8"),
        **dict.fromkeys(
            [*invalid_json, b'{"a":NaN}', b'{"a":1,}', b'{"a":01}'], "invalid_json"
        ),
        **dict.fromkeys([b"null", b"[{}]", b'"{}"', b"7"], "not_object"),
    }
    assert applied(spark, payloads.payload_defect, "binary", expected) == expected


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        b'{"n": 7, "s": " a\\n\\u00e9 ", "extra": 1}': (7, " a\né "),
        b'{"N": 7, "S": "x"}': (None, None),
        b'{"n": "7", "s": 182.4500}': (None, "182.4500"),
        b'{"n": 7.0, "s": true}': (None, "true"),
        b'{"n": 9223372036854775808, "s": ""}': (None, ""),
        b'{"n": "", "s": 1e-05}': (None, "1e-05"),
        b'{"n": {"s": "inner"}, "s": [1,"a"]}': (None, '[1,"a"]'),
        b'{"n": [1, [2]], "s": "\\"s\\": 5"}': (None, '"s": 5'),
        b'{"s": {"n":1}, "n": -9223372036854775808}': (-(2**63), '{"n":1}'),
        b'{"n": 1, "n": 2, "s": null}': (2, None),
    }
    schema = struct_of(n=BIGINT, s=STRING)
    actual = applied(
        spark,
        lambda value: payloads.parse_json_fields(value, schema),
        "binary",
        expected,
    )
    assert {text: tuple(fields.values()) for text, fields in actual.items()} == expected
