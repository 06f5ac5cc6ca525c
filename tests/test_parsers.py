"""The period and price parsers agree with plain Python regular expressions on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.functions import numbers, periods

# Characters the period texts are made of, plus a few that stress word boundaries.
ALPHABET = "0123456789 /-_.Pabcdeimnorstyz"


def python_parse(text):
    month = re.search(r"\b(\d{2})\b", text)
    year = re.search(r"(\d{2})$", text)
    trend_m = re.search(r"(?<=\s)\d{2}", text)
    trend_y = re.search(r"(?<=\s)\d{4}", text)
    m = int(month.group(1)) if month else None
    quarter = None
    if m is not None:
        q = f"Q{(m + 2) // 3}" if 1 <= m <= 12 else "nan"
        quarter = f"{q} {year.group(1) if year else 'nan'}"
    return (m, year.group(1) if year else None, int(trend_m.group()) if trend_m else None,
            int(trend_y.group()) if trend_y else None, quarter)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=16), min_size=200, max_size=200))
def test_period_parsers_match_python(spark, texts):
    texts = texts + ["Period 03 2023", "March 2023", "13/2023", "11/2022", "Not assigned", "Period 13 2024", "3/2023"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = df.select("p", periods.load_month("p"), periods.load_year_text("p"), periods.trend_month("p"),
                    periods.trend_year("p"), periods.quarter_label("p")).collect()
    for row in got:
        assert tuple(row[1:]) == python_parse(row[0]), row[0]


def test_prices_parse_like_python_float(spark):
    # Made-up price texts for the test, including malformed ones.
    texts = ["$1,234.50", "-$12.50", "$0.00", "$1,000,000.01", " $7.5 ", "$12.3.4", "$ten", "12,3", "+$4.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", numbers.is_valid_price_text("t").alias("ok")).collect()
    for r in rows:
        digits = r.t.replace("$", "").replace(",", "")
        try:
            float(digits)
            python_ok = re.fullmatch(r"\s*[-+]?[0-9]+(\.[0-9]+)?\s*", digits) is not None
        except ValueError:
            python_ok = False
        assert r.ok == python_ok, r.t
    valid = df.filter(numbers.is_valid_price_text("t"))
    for r in valid.select("t", numbers.parse_price("t").alias("v")).collect():
        assert r.v == float(r.t.replace("$", "").replace(",", ""))
    exact = valid.select(numbers.parse_price_exact("t").cast("string").alias("v")).collect()
    assert all(r.v is not None for r in exact)
