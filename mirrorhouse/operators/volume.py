"""Anomaly detection and forecasting for change feed volume, based on weekly seasonality.

Changes are aggregated by date first, so later steps scale with the number of days rather than the number of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.operators.backlog import BATCH, KIND, is_delete, is_update
from mirrorhouse.operators.change_files import DELETE, UPDATE

# Lookback window, in days, used to estimate the forecast level.
RECENT_DAYS = 14

# Smoothing prior: the weekday row count at which a group's weekday share and overall share are weighted equally.
PRIOR_ROWS = 5000


def detect_volume_anomalies(changes: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Compare each date's update and delete counts with the median of the other dates on the same weekday.

    ``verdict`` is unknown (no dates to compare with), missing, high or low (off by more than a factor of
    ``tolerance``), or normal. Dates with no rows are included.
    """
    daily = changes.groupBy(BATCH).agg(
        F.count_if(is_update()).alias(UPDATE), F.count_if(is_delete()).alias(DELETE)
    )
    file_counts = _fill_missing_dates(daily).unpivot(
        BATCH, [UPDATE, DELETE], KIND, "change_rows"
    )
    window = Window.partitionBy(KIND, "weekday")
    rank = F.col("rank")
    other_count = F.col("others")
    row_count = F.col("change_rows")
    baseline = F.col("usual_rows")

    def get_nth_other_value(n: Column) -> Column:
        """Return the nth smallest count excluding the current date. Offsetting the rank avoids a self-join."""
        nth_value, next_value = (
            F.max(F.when(rank == position, row_count)).over(window)
            for position in (n, n + 1)
        )
        return F.when(n < rank, nth_value).otherwise(next_value)

    median = (
        get_nth_other_value(F.ceil(other_count / 2))
        + get_nth_other_value(F.floor(other_count / 2) + 1)
    ) / 2
    verdict = (
        F.when(baseline.isNull(), "unknown")
        .when((row_count == 0) & (baseline > 0), "missing")
        .when(row_count > baseline * tolerance, "high")
        .when(row_count < baseline / tolerance, "low")
        .otherwise("normal")
    )
    return (
        file_counts.withColumn("weekday", F.dayofweek(BATCH))
        .withColumns(
            {
                "rank": F.row_number().over(window.orderBy(row_count)),
                "others": F.count("*").over(window) - 1,
            }
        )
        .select(BATCH, KIND, row_count, median.alias("usual_rows"))
        .withColumn("verdict", verdict)
    )


def backtest_forecast(
    changes: DataFrame, group_column: str, horizon: int = 7
) -> DataFrame:
    """Forecast row counts per group for the last ``horizon`` dates from earlier ones, alongside the actual counts.

    Each prediction is the weekday's baseline total, times the recent ratio of actual to baseline totals, times
    the group's share. The first two are medians, so they are robust to spikes and missing batches.
    """
    counts = changes.groupBy(BATCH, group_column).agg(
        F.count(group_column).alias("actual_rows")
    )
    # Age is the number of days before the last training date, so forecast dates have negative ages.
    daily_totals = _fill_missing_dates(
        counts.groupBy(BATCH).agg(F.sum("actual_rows").alias("total"))
    ).select(
        BATCH,
        "total",
        F.dayofweek(BATCH).alias("weekday"),
        (F.datediff("last_date", BATCH) - horizon).alias("age"),
    )
    overall_share = F.col("own_rows") / F.col("past_rows")
    smoothed_share = (F.col("own_weekday_rows") + PRIOR_ROWS * overall_share) / (
        F.col("weekday_rows") + PRIOR_ROWS
    )
    return (
        _past_rows_by_weekday(counts, daily_totals, group_column)
        .join(_forecast_daily_totals(daily_totals), "weekday")
        .join(counts, [BATCH, group_column], "left")
        .select(
            BATCH,
            group_column,
            F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"),
            (F.col("predicted_total") * smoothed_share).alias("predicted_rows"),
        )
    )


def _forecast_daily_totals(daily: DataFrame) -> DataFrame:
    """Return each forecast date's ``predicted_total``, with the training totals ``past_rows`` and ``weekday_rows``."""
    all_days = Window.partitionBy()
    by_weekday = Window.partitionBy("weekday")
    past_total = F.when(F.col("age") >= 0, F.col("total"))
    baseline = F.coalesce(
        F.median(past_total).over(by_weekday), F.avg(past_total).over(all_days)
    )
    recent_ratio = F.when(F.col("age") < RECENT_DAYS, F.try_divide(past_total, "usual"))
    level = F.coalesce(F.median(recent_ratio).over(all_days), F.lit(1.0))
    return (
        daily.withColumns(
            {
                "usual": baseline,
                "weekday_rows": F.coalesce(
                    F.sum(past_total).over(by_weekday), F.lit(0)
                ),
            }
        )
        .withColumns(
            {
                "predicted_total": F.col("usual") * level,
                "past_rows": F.sum(past_total).over(all_days),
            }
        )
        .filter("age < 0")
    )


def _past_rows_by_weekday(
    counts: DataFrame, daily_totals: DataFrame, group_column: str
) -> DataFrame:
    """Return each training group's ``own_weekday_rows`` for every weekday (0 if none) and its total ``own_rows``."""
    weekday_sums = [
        F.sum(F.when(F.col("weekday") == day, F.col("actual_rows")).otherwise(0))
        for day in range(1, 8)
    ]
    return (
        counts.filter(F.isnotnull(group_column))
        .join(daily_totals.filter("age >= 0"), BATCH)
        .groupBy(group_column)
        .agg(
            F.sum("actual_rows").alias("own_rows"),
            F.array(*weekday_sums).alias("by_weekday"),
        )
        .select(
            group_column,
            "own_rows",
            F.posexplode("by_weekday").alias("place", "own_weekday_rows"),
        )
        .withColumn("weekday", F.col("place") + 1)
    )


def _fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Fill date gaps in ``daily`` with zero counts and add a ``last_date`` column."""
    date_range = daily.agg(
        F.min(BATCH).alias("first_date"), F.max(BATCH).alias("last_date")
    )
    calendar = date_range.select(
        F.explode(F.sequence("first_date", "last_date")).alias(BATCH), "last_date"
    )
    return calendar.join(daily, BATCH, "left").fillna(0)
