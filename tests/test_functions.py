"""Tests for parsing, formatting and normalizing numbers, dates and text."""

import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gradeflow.functions.dates import parse_date, utc_date, utc_hour, utc_week
from gradeflow.functions.numbers import parse_decimal, parse_id, short_text
from gradeflow.functions.text import bare_label, loose_text
from gradeflow.schemas import GRADE, TEXT, TIME, WEIGHT, build_schema
from gradeflow.session import settings
from tests.support import make_df


def evaluate(spark, column_fn, inputs, data_type=TEXT):
    df = make_df(
        spark, build_schema(value=data_type), [{"value": value} for value in inputs]
    )
    results = df.select(column_fn(col("value"))).toArrow()[0].to_pylist()
    return dict(zip(inputs, results, strict=True))


def as_grade(text):
    return parse_decimal(text, GRADE)


def test_parse_decimal_is_exact_and_rounds_half_away_from_zero(spark):
    expected = {
        "7": "7",
        " 7.5 ": "7.5",
        ".5": "0.5",
        "+7.": "7",
        "7.5E+00": "7.5",
        "75e-1": "7.5",
        "7.50005": "7.5001",
        "-7.50005": "-7.5001",
        "5e-5": "0.0001",
        "0.00004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "99999.99994": "99999.9999",
        "0e50": "0",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
    }
    assert evaluate(spark, as_grade, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_parse_decimal_returns_null_for_invalid_or_out_of_range_input(spark):
    texts = [
        "",
        " ",
        ".",
        "-",
        "7,5",
        "7.5.1",
        "NaN",
        "Infinity",
        "1e",
        "e1",
        "0x7",
        "7d",
        "7f",
    ]
    texts += [
        "7\n",
        "\t7",
        "7 5",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "99999.99995",
        "1e5",
        "1e999",
    ]
    assert set(evaluate(spark, as_grade, [*texts, None]).values()) == {None}


def test_weights_allow_six_decimal_places_and_three_integer_digits(spark):
    expected = {"0.3333335": Decimal("0.333334"), "999": 999, "2500": None, "25%": None}
    assert (
        evaluate(spark, lambda text: parse_decimal(text, WEIGHT), expected) == expected
    )


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0159.e-+ ", max_size=8), min_size=100, max_size=100))
def test_parse_decimal_matches_python_decimal(spark, texts):
    def parse_with_python(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        if Decimal(text).copy_abs() >= Decimal("99999.99995"):
            return None
        return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    assert evaluate(spark, as_grade, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parse_id_accepts_only_integers_with_optional_dot_zero_suffix(spark):
    expected = {"12": 12, " -12.0 ": -12, "+012": 12, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        ["12.00", "12.", "12.5", "#12", "1e1", "", "12\n", str(2**63)]
    )
    assert evaluate(spark, parse_id, expected) == expected


def test_short_text_omits_exponent_and_extra_trailing_zeros(spark):
    expected = {
        6: "6.0",
        100: "100.0",
        1.5: "1.5",
        -0.3: "-0.3",
        0.0001: "0.0001",
        1.05: "1.05",
    }
    assert evaluate(spark, short_text, expected, GRADE) == expected


def test_parse_date_accepts_only_valid_iso_or_day_first_dates(spark):
    expected = dict.fromkeys(
        ["2026-04-10", "2026-04-10T08:00", "10/04/2026 8h"], date(2026, 4, 10)
    )
    expected |= dict.fromkeys(["2026-09-31", "29/02/2026", "2026-4-10", " 2026-04-10"])
    expected |= dict.fromkeys(["0000-01-01", "soon", None])
    assert evaluate(spark, parse_date, expected) == expected


def test_utc_truncation_ignores_session_time_zone(spark):
    late_sunday = datetime(2026, 8, 2, 23, 59, 59, 999999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 1, timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        days, weeks, hours = (
            list(evaluate(spark, column_fn, [late_sunday, before_epoch], TIME).values())
            for column_fn in (utc_date, utc_week, utc_hour)
        )
    assert days == [date(2026, 8, 2), date(1969, 12, 31)]
    assert weeks == [date(2026, 7, 27), date(1969, 12, 29)]
    assert hours[0] == datetime(2026, 8, 2, 23, tzinfo=timezone.utc)


def test_text_normalization_uses_ascii_only_rules(spark):
    expected = {" Aprovado ": "aprovado", "ÉTICA\t": "Ética\t", "  ": None}
    assert evaluate(spark, loose_text, expected) == expected
    expected = {"p-1 ": "P1", "\N{LATIN SMALL LETTER LONG S}ub1": "UB1"}
    assert evaluate(spark, bare_label, expected) == expected
