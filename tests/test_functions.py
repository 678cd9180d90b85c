"""Tests for column expressions. Malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tallyhouse.functions import dates, money, parsing, text
from tallyhouse.operators.frames import create_dataframe
from tests.support import rows_of

NBSP = "\N{NO-BREAK SPACE}"


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(rows_of(df.select("value", column_fn(col("value")).alias("result"))))


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    stripped = evaluate(
        spark, lambda _: text.strip("value"), [f"{c}a{c}b{c}" for c in characters]
    )
    removed = {
        padded[0] for padded, result in stripped.items() if result == padded[1:-1]
    }
    # Python also treats the four information separators as whitespace; Unicode does not.
    assert removed == {c for c in characters if c.isspace()} - set("\x1c\x1d\x1e\x1f")
    assert all(
        result == padded
        for padded, result in stripped.items()
        if padded[0] not in removed
    )


def test_strip_handles_repeated_whitespace_one_sided_padding_empty_and_null(spark):
    cases = {"": "", " ": "", f"\t{NBSP} \r": "", f" \ta {NBSP}": "a", None: None}
    cases |= {"é\t": "é", "\té": "é", f"a{NBSP}": "a", f"{NBSP}a": "a", "à": "à"}
    assert evaluate(spark, lambda _: text.strip("value"), cases) == cases


def test_splits_name_at_first_ascii_space(spark):
    cases = {
        "Ann Lee": ["Ann", "Lee"],
        "Ann  Lee": ["Ann", "Lee"],
        "Ann van  der Berg": ["Ann", "van  der Berg"],
        f"Ann{NBSP} Lee": ["Ann", "Lee"],
        f"Ann{NBSP}Lee": [f"Ann{NBSP}Lee", None],
        "": ["", None],
    }
    assert evaluate(spark, lambda _: array(*text.split_name("value")), cases) == cases


def test_list_length_includes_empty_items(spark):
    cases = {"": 1, ";": 2, "a;;b;": 4, "é": 1, None: None}
    assert evaluate(spark, text.list_length, cases) == cases


def test_parse_price(spark):
    valid = {
        "4": "4",
        ".5": "0.5",
        "5.": "5",
        "+1.25e1": "12.5",
        "-0.00005": "-0.0001",
        "0.0000499999999999999999999999999999999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
        "0" * 60 + "7": "7",
        "0e99": "0",
        "1E-99999999999": "0",
    }
    invalid = [
        "",
        ".",
        "e1",
        "1e",
        "4,50",
        "1_0",
        "inf",
        "NaN",
        "1d",
        "0x1p2",
        "1 0",
        "4\n",
        "--1",
    ]
    invalid += [
        "99999999999999.99995",
        "1e14",
        "1e99999999999",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    expected = {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parsing.parse_price, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**13), 10**13, places=7), min_size=50, max_size=50))
def test_parse_price_rounds_half_away_from_zero(spark, numbers):
    expected = {
        fmt.format(number): number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for number in numbers
        for fmt in ("{:f}", "{:+e}")
    }
    assert evaluate(spark, parsing.parse_price, expected) == expected


def test_parse_quantity(spark):
    valid = ["0", "+3", "007", "-2", str(2**63 - 1), str(-(2**63)), "0" * 30 + "1"]
    invalid = [
        "",
        "+",
        "3.0",
        "1e2",
        "1_0",
        "3L",
        "x",
        str(2**63),
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    expected = {value: int(value) for value in valid} | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_quantity, expected) == expected


def test_parse_date(spark):
    valid = ["20240229", "00010101", "15821010", "99991231"]
    invalid = [
        "",
        "20230229",
        "19000229",
        "2024-02-29",
        "00000101",
        "2024229",
        "202402290",
    ]
    invalid += ["20241301", "20240100", "+2024011"]
    expected = {value: date.fromisoformat(value) for value in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, parsing.parse_date, expected) == expected


def test_money_rounds_half_away_from_zero(spark):
    cent_cases = {
        Decimal("1.0050"): 1.01,
        Decimal("-1.0050"): -1.01,
        Decimal("2.6749"): 2.67,
    }
    whole_cases = {
        Decimal("0.5000"): 1.0,
        Decimal("2.5000"): 3.0,
        Decimal("-2.5000"): -3.0,
    }
    assert evaluate(spark, money.to_cents, cent_cases, money.AMOUNT_TYPE) == cent_cases
    assert (
        evaluate(spark, money.to_whole, whole_cases, money.AMOUNT_TYPE) == whole_cases
    )


def test_calendar_labels(spark):
    cases = {
        date(2024, 3, 31): ["Q1", "March"],
        date(2024, 4, 1): ["Q2", "April"],
        date(1, 9, 30): ["Q3", "September"],
        date(9999, 12, 31): ["Q4", "December"],
    }

    def build_labels(date_col):
        return array(dates.quarter_label(date_col), dates.month_name(date_col))

    assert evaluate(spark, build_labels, cases, "date") == cases
