"""Test the type parsers and money arithmetic against pure Python reference implementations."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support.comparing import collect_dicts
from tests.support.rows import make_df
from tillhouse.functions.money import mean_to_cents
from tillhouse.functions.parsing import to_date, to_integer, to_number


def apply_parser(spark, parser, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    return {
        r["text"]: r["value"]
        for r in collect_dicts(df.withColumn("value", parser("text")))
    }


def plain_integer(text: str) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def plain_number(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    value = Decimal(text)
    if value.copy_abs() >= Decimal("999999999999.9999995"):
        return None
    with localcontext(prec=100):
        return value.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def plain_date(text: str) -> date | None:
    match = re.fullmatch(r" *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *", text)
    try:
        return match and date(int(match[3]), int(match[1]), int(match[2]))
    except ValueError:
        return None


def test_to_integer(spark):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+007": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
    }
    invalid = [
        None,
        "",
        " ",
        "12.5",
        "12.",
        "1e3",
        "0x10",
        "2147483648",
        "\t1",
        "1\n",
        "١",
        "1L",
    ]
    assert apply_parser(spark, to_integer, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_to_number(spark):
    valid = {
        "5.": "5",
        ".5": "0.5",
        " 1e3 ": "1000",
        "2E-1": "0.2",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "999999999999.999999": "999999999999.999999",
        "0e99": "0",
        "0e99999999999": "0",
        "1e-99999999999": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "1e12",
        "1e99999999999",
        "NaN",
        "Infinity",
        "1,5",
        "1.5d",
        "1e",
        "e1",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_parser(spark, to_number, expected) == expected


def test_to_date(spark):
    valid = {
        "5/4/2021": date(2021, 5, 4),
        " 05/04/2021 ": date(2021, 5, 4),
        "2/29/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid = [
        None,
        "",
        "2/29/1900",
        "13/1/2021",
        "1/1/0000",
        "5/4/21",
        "2021-05-04",
        "5/4/2021 1",
    ]
    assert apply_parser(spark, to_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@pytest.mark.parametrize(
    ("parser", "plain", "pieces"),
    [
        (
            to_integer,
            plain_integer,
            ["1", "0", "214", "7483647", "7483648", "-", "+", " ", "."],
        ),
        (
            to_number,
            plain_number,
            ["1", "0", "00", "5", "999", ".", ".", "e", "-", "+", " "],
        ),
        (
            to_date,
            plain_date,
            ["2/", "02/", "12/", "0/", "29/", "31/", "20", "00", "2024", " "],
        ),
    ],
)
def test_parsers_match_python_reference_on_random_input(spark, parser, plain, pieces):
    rng = random.Random(0)
    texts = {"".join(rng.choices(pieces, k=rng.randint(1, 7))) for _ in range(60_000)}
    expected = {text: plain(text) for text in texts}
    assert sum(value is not None for value in expected.values()) > 30
    assert apply_parser(spark, parser, texts) == expected


def test_mean_to_cents_rounds_exact_mean_half_away_from_zero(spark):
    rng = random.Random(0)
    cases = [
        (Decimal(rng.randint(-9_999, 9_999)) / 1_000, rng.randint(1, 8))
        for _ in range(500)
    ]
    just_under_half_cent = (Decimal("4999999999.999999"), 10**12)
    cases += [just_under_half_cent, (Decimal("999999999999.999999"), 1)]
    df = make_df(spark, [*cases, (None, 0)], "total decimal(28, 6), count long")

    def reference_mean(total: Decimal, count: int) -> Decimal:
        cents = int(abs(Fraction(total) / count) * 100 + Fraction(1, 2))
        return (Decimal(cents) / 100).copy_sign(total)

    means_df = df.select(mean_to_cents(F.col("total"), F.col("count")).alias("mean"))
    assert [row["mean"] for row in collect_dicts(means_df)] == [
        *(reference_mean(*case) for case in cases),
        None,
    ]
