"""Weekly demand of each catalogue product, from its own history and that of all products.

Most products sell a few units a month, so a product's own weekly mean is mostly
chance. It is drawn towards the mean of all products as far as the spread between
products is no more than chance would give, which the history itself tells.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.timefmt import as_datetime, ntz_lit


def _prior(products: int, weeks: int, units: int, squares: int, total_squares: int) -> tuple[float, float]:
    """The mean weekly units of all products, and the number of weeks that this mean weighs.

    ``units`` is the sum over products, ``squares`` that of squared weekly units,
    ``total_squares`` that of squared product totals; whole numbers, so the order of
    the rows doesn't matter.
    """
    mean = units / (products * weeks)
    chance = (squares - total_squares / weeks) / (products * (weeks - 1))
    between = (total_squares - units * units / products) / (max(products - 1, 1) * weeks * weeks) - chance / weeks
    return mean, chance / between if between > 0 and chance > 0 else 0.0 if between > 0 else float(weeks)


def demand_forecast(orders: DataFrame, products: DataFrame, as_of, weeks_ahead: int = 4, history_weeks: int = 83) -> DataFrame:
    """``expected_units`` of each product for the weeks from ``as_of`` (a Monday), beside the ``sold_units`` known by now.

    Only orders of the ``history_weeks`` before ``as_of`` teach. Orders of 0 or
    fewer units don't count.
    """
    start = as_datetime(as_of)
    first, end = start - timedelta(weeks=history_weeks), start + timedelta(weeks=weeks_ahead)
    weekly = orders.where((F.col("quantity") > 0) & (F.col("sold_at") >= ntz_lit(first)) & (F.col("sold_at") < ntz_lit(end))).groupBy(
        "product_id", F.to_date(F.date_trunc("week", "sold_at")).alias("week_start")).agg(F.sum("quantity").alias("units"))
    weekly = weekly.join(products.select("product_id"), "product_id", "left_semi")
    past = F.col("week_start") < F.lit(start.date())
    history = weekly.where(past).groupBy("product_id").agg(F.sum("units").alias("total"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    units, squares, total_squares = (int(n or 0) for n in history.agg(
        F.sum("total"), F.sum("squares"), F.sum(F.col("total").cast("decimal(19,0)") * F.col("total"))).first())
    mean, weight = _prior(max(products.count(), 1), history_weeks, units, squares, total_squares)

    expected = (F.coalesce("total", F.lit(0)) + F.lit(mean * weight)) / F.lit(history_weeks + weight)
    coming = F.array(*(F.lit((start + timedelta(weeks=i)).date()) for i in range(weeks_ahead)))
    rows = products.select("product_id").join(history, "product_id", "left").select(
        "product_id", F.explode(coming).alias("week_start"), expected.alias("expected_units"))
    return rows.join(weekly.where(~past), ["product_id", "week_start"], "left").select(
        "product_id", "week_start", "expected_units", F.coalesce("units", F.lit(0)).alias("sold_units"))
