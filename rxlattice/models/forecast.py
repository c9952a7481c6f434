"""Forecast daily revenue as a level, times yearly growth, a weekday factor and a month factor."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    datediff,
    dayofweek,
    lit,
    month,
    try_divide,
)

from rxlattice.analytics.sales import DateRange
from rxlattice.functions.columns import coalesce_zero
from rxlattice.functions.money import line_amount
from rxlattice.scratch import materialize

_DAYS_PER_YEAR = 365

# Pseudocount, in days, that shrinks each seasonal factor towards 1.
_FACTOR_SMOOTHING = 10

# Year-over-year growth is clamped to this range before it is extrapolated.
_GROWTH_LIMITS = (0.8, 1.25)


def forecast_daily_sales(
    lines: DataFrame, period: DateRange, yearly_decay: float = 0.5
) -> DataFrame:
    """Return the actual ``ventes`` and a ``forecast`` for each day of ``period``.

    The model is fitted on every day from the first to the last sale before ``period``. Years are
    counted back from that last sale, and each has ``yearly_decay`` times the weight of the next.
    """
    lines_by_date = lines.filter(col("date") <= period.last).groupBy("date")
    daily_sales = materialize(lines_by_date.agg(F.sum(line_amount()).alias("ventes")))
    past_sales = daily_sales.filter((col("date") < period.first) & (col("ventes") != 0))
    cutoff = period.first - dt.timedelta(1)
    train_range = DateRange(
        *(day or cutoff for day in past_sales.agg(F.min("date"), F.max("date")).first())
    )

    def build_daily_features(date_range: DateRange) -> DataFrame:
        return (
            date_range.calendar(lines.sparkSession)
            .join(daily_sales, "date", "left")
            .select(
                "date",
                coalesce_zero("ventes").cast("double").alias("ventes"),
                dayofweek("date").alias("weekday"),
                month("date").alias("month"),
                ceil(datediff("date", lit(train_range.last)) / _DAYS_PER_YEAR).alias(
                    "year"
                ),
            )
        )

    history = build_daily_features(train_range)
    future = build_daily_features(period)
    yearly_stats = history.groupBy("year").agg(
        avg("ventes").alias("level"), count_if(col("ventes") != 0).alias("n_days")
    )
    level, growth = _estimate_level_and_growth(yearly_stats.collect(), yearly_decay)

    ratios = history.join(yearly_stats, "year").withColumn(
        "ratio", try_divide("ventes", "level")
    )
    weight = F.pow(lit(yearly_decay), -col("year")) * col("n_days") / _DAYS_PER_YEAR
    observed = F.sum(weight * col("ratio"))
    expected = F.sum(weight)
    factor = (observed + _FACTOR_SMOOTHING) / (expected + _FACTOR_SMOOTHING)
    for season in ("weekday", "month"):
        factors = ratios.groupBy(season).agg(factor.alias(f"{season}_factor"))
        future = future.join(factors, season, "left").fillna(1.0, [f"{season}_factor"])

    trend = level * F.pow(lit(growth), col("year"))
    forecast = trend * col("weekday_factor") * col("month_factor")
    return future.select("date", "ventes", forecast.alias("forecast"))


def _estimate_level_and_growth(stats: list[Row], decay: float) -> tuple[float, float]:
    """Estimate mean daily revenue as of the latest year, and the year-over-year growth factor."""
    weights = {row.year: row.n_days * decay**-row.year for row in stats}
    eligible = {
        year: level
        for year, level, n in stats
        if level > 0 and n > 0.7 * _DAYS_PER_YEAR
    }
    ratios = {
        year: eligible[year] / eligible[year - 1]
        for year in eligible
        if year - 1 in eligible
    }
    min_growth, max_growth = _GROWTH_LIMITS
    growth = min(
        max(_weighted_mean(ratios, weights, default=1.0), min_growth), max_growth
    )
    levels = {row.year: row.level * growth**-row.year for row in stats}
    return _weighted_mean(levels, weights, default=0.0), growth


def _weighted_mean(
    values: dict[int, float], weights: dict[int, float], default: float
) -> float:
    total = math.fsum(weights[year] for year in values)
    return (
        math.fsum(weights[year] * values[year] for year in values) / total
        if total
        else default
    )
