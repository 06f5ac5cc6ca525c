"""Next-quarter purchase price forecast per material.

Each material's quarterly price is the median of its distinct price
observations in that quarter (robust to the 10x and 0.1x keying errors the
history carries).  A least-squares line through all quarterly prices, indexed by
quarter number, is extended to the quarter after the newest one of any material,
within the prices the material has had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.numbers import parse_price_exact
from shopfloor.operators.outliers import price_counts, quartiles
from shopfloor.operators.trend import linear_forecast
from shopfloor.plans.purchasing import price_triples

QUARTERS_PER_YEAR = 4


def quarterly_prices(purchases: DataFrame) -> DataFrame:
    """Median price per (material, period) over the distinct price observations."""
    triples = price_triples(purchases).withColumn("price", parse_price_exact("price_text"))
    counts = price_counts(triples, ["material", "period_key", "year", "period"])
    med = quartiles(counts, ["material", "period_key", "year", "period"], fractions=(0.5,))
    return med.select("material", "period_key", "year", "period", F.col("p50").alias("price"),
                      (F.col("year") * QUARTERS_PER_YEAR + F.col("period") - 1).alias("t"))


def purchase_price_forecast(purchases: DataFrame) -> DataFrame:
    """Forecast of every material's price for the quarter after the newest recorded one."""
    fit = linear_forecast(quarterly_prices(purchases), ["material"], "t", "price", carry=["period_key"])
    year = F.floor(F.col("forecast_t") / QUARTERS_PER_YEAR).cast("int")
    period = (F.col("forecast_t") % QUARTERS_PER_YEAR + 1).cast("int")
    return fit.select("material", F.col("period_key").alias("last_period_key"),
                      F.format_string("%02d%04d", period, year).alias("forecast_period_key"),
                      F.col("last_value").alias("last_price"), F.col("forecast").alias("forecast_price"),
                      F.col("points").alias("quarters"), "slope")
