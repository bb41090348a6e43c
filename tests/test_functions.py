"""Test column expressions against Python equivalents. Malformed values are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from itertools import product

from starmart.functions.calendar import date_key, day_attributes
from starmart.functions.metrics import percent_sql
from starmart.functions.parsing import parse_date, parse_decimal, parse_whole_part
from starmart.functions.text import strip_white_space
from starmart.model import MONEY, SMALLINT
from starmart.sources.tables import create_small_df
from tests.comparing import collect_sorted_rows
from tests.rows import make_calendar_row


def test_number_parsing_matches_python_decimal(spark):
    def parse_expected(text: str) -> tuple:
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None, None
        rounded = Decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=999)
        )
        truncated = int(Decimal(text))
        return rounded if abs(rounded) < 10**8 else None, (
            truncated if -32768 <= truncated < 32768 else None
        )

    rng = random.Random(6)
    tokens = [*"--...0459 +e", "00005", "32767", "32768", "9" * 8, "0" * 45, "9" * 45]
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20_000)}
    )
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    parsed_df = df.select(
        "text", parse_decimal("text", MONEY), parse_whole_part("text", SMALLINT)
    )
    assert collect_sorted_rows(parsed_df) == [
        (text, *parse_expected(text)) for text in texts
    ]


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    def parse_expected(month: str, day: str, year: str) -> date | None:
        if not (len(month) <= 2 and len(day) <= 2 and len(year) == 4):
            return None
        try:
            return date(int(year), int(month), int(day))
        except ValueError:
            return None

    months = ["", "0", "2", "02", "002", "10", "13"]
    days = ["00", "9", "10", "29", "30", "31"]
    years = ["0000", "0001", "1582", "1900", "2000", "2019", "9999", "19", "20190"]
    cases = {
        "/".join(parts): parse_expected(*parts)
        for parts in product(months, days, years)
    }
    df = create_small_df(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", parse_date("text")).collect()) == cases


def test_calendar_attributes_match_python(spark):
    days = [date(2014, 12, 20) + timedelta(n) for n in range(2300)]
    calendar_df = create_small_df(spark, [(day,) for day in days], "day date").select(
        date_key("day"), "day", *day_attributes("day").values()
    )
    assert collect_sorted_rows(calendar_df) == [make_calendar_row(day) for day in days]


def test_strip_white_space_matches_python_strip(spark):
    texts = [
        f"{chr(code)}a{chr(code)}b{chr(code)}" for code in [*range(0x3100), 0xFEFF]
    ]
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    assert collect_sorted_rows(df.select("text", strip_white_space("text"))) == [
        (text, text.strip()) for text in texts
    ]


def test_percentages_round_half_away_from_zero_without_double_rounding(spark):
    def compute_expected(numerator: Decimal, denominator: Decimal) -> Fraction | None:
        if not denominator:
            return None
        basis_points = 10_000 * Fraction(numerator) / Fraction(denominator)
        return Fraction(
            int(basis_points + Fraction(1 if basis_points > 0 else -1, 2)), 100
        )

    numerators = [
        "0",
        "1",
        "-1",
        "0.0001",
        "49999999999.9999",
        "-49999999999.9999",
        "50000000000",
    ]
    denominators = ["0", "3", "-3", "20000", "0.0001", "1000000000000000"]
    cases = [
        (Decimal(num), Decimal(denom)) for num in numerators for denom in denominators
    ]
    df = create_small_df(spark, cases, "part decimal(22,4), whole decimal(22,4)")
    assert collect_sorted_rows(df.selectExpr("*", percent_sql("part", "whole"))) == [
        (*case, compute_expected(*case)) for case in sorted(cases)
    ]
