"""Test that estimates and forecasts stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from mirrorhouse.operators import sketches
from mirrorhouse.operators.volume import backtest_forecast
from mirrorhouse.queries import backlogs, quality, reconciliation
from mirrorhouse.queries.campus import ENROLLMENT, Campus
from mirrorhouse.queries.campus_sql import KEY, LIVE_ENROLLMENT
from mirrorhouse.session import create_local_dataframe
from tests.support import to_multiset, night, run_sql


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    return (
        str(data_root / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def is_quantile(value, values, quantile):
    lower_rank = sum(v < value for v in values)
    upper_rank = sum(v <= value for v in values)
    tolerance = 0.001 * len(values) + 1
    return (
        lower_rank < upper_rank
        and lower_rank - tolerance <= quantile * len(values) <= upper_rank + tolerance
    )


def test_split_points_produce_balanced_ranges(spark, data_dir):
    class_numbers = [
        row[0] for row in run_sql(data_dir, "SELECT class_nbr FROM src_enrollment")[1]
    ]
    points = sorted(quality.approx_split_points(spark, data_dir).collect())
    assert [point.split_no for point in points] == (
        list(range(1, 32)) if class_numbers else []
    )
    assert all(
        is_quantile(bound, class_numbers, split_no / 32) for split_no, bound in points
    )


def test_arrival_lag_percentiles_are_within_tolerance(spark, data_dir):
    statement = "SELECT batch_date, arrived_at, updated_at FROM enrollment_changes WHERE file_kind = 'Update'"
    lags = defaultdict(list)
    for batch_date, arrived_at, updated_at in run_sql(
        data_dir, f"{statement} AND updated_at IS NOT NULL"
    )[1]:
        lags[batch_date].append((arrived_at - updated_at) // timedelta(seconds=1))
    estimates = backlogs.approx_arrival_lag(spark, data_dir).collect()
    assert {row.batch_date: row.update_rows for row in estimates} == {
        day: len(batch_lags) for day, batch_lags in lags.items()
    }
    for batch_date, _, *percentiles in estimates:
        assert all(
            is_quantile(lag, lags[batch_date], q)
            for lag, q in zip(percentiles, (0.5, 0.9, 0.99), strict=True)
        )


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, data_dir):
    rows = run_sql(data_dir, f"SELECT {KEY} FROM enrollment_changes")[1]
    column_values = (
        pair for row in rows for pair in zip(ENROLLMENT.keys, row, strict=True)
    )
    exact_counts = Counter(
        (name, str(value)) for name, value in column_values if value is not None
    )
    approx_counts = {
        row[:2]: row.approx_rows
        for row in backlogs.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(approx_counts)
    for pair, estimate in approx_counts.items():
        assert exact_counts[pair] >= 0.005 * len(rows) and abs(
            estimate - exact_counts[pair]
        ) <= 0.0025 * len(rows)


def test_detects_value_at_frequency_threshold_among_unique_values(spark):
    df = spark.range(0, 2_000_000, 1, 50).selectExpr(
        "if(id % 100 = 0, -1, if(id % 201 = 1, -2, id)) AS v"
    )
    ((_, value, estimate),) = sketches.find_frequent_values(df, ["v"], 0.01).collect()
    assert (value, estimate) == ("-1", pytest.approx(20_000, abs=5_000))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for side, table in (("source", LIVE_ENROLLMENT), ("warehouse", "wh_enrollment")):
        for key in run_sql(data_dir, f"SELECT {KEY} FROM {table}")[1]:
            groups[side, key[1]].append(key)
    estimates = reconciliation.approx_key_counts(spark, data_dir).collect()
    assert {row[:2]: row.row_count for row in estimates} == {
        group: len(keys) for group, keys in groups.items()
    }
    for row in estimates:
        keys = groups[row[:2]]
        assert row.approx_keys == pytest.approx(
            len({key for key in keys if None not in key}), rel=0.03
        )
        assert row.approx_people == pytest.approx(
            len({key[0] for key in keys} - {None}), rel=0.03
        )


def test_approx_missing_keys_has_high_recall_and_no_false_positives(spark, data_dir):
    missing = to_multiset(
        run_sql(
            data_dir,
            f"SELECT {KEY} FROM {LIVE_ENROLLMENT} ANTI JOIN wh_enrollment USING ({KEY})",
        )[1]
    )
    detected = to_multiset(reconciliation.approx_missing_keys(spark, data_dir))
    assert detected <= missing
    assert (missing - detected).total() <= 0.01 * missing.total()


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.0), ("sf0.1", 0.6)])
def test_forecast_outperforms_per_term_daily_mean_baseline(
    spark, data_root, scale, allowed
):
    data_dir = str(data_root / scale)
    forecast = backlogs.forecast_change_volume(spark, data_dir).collect()
    cutoff = min(row.batch_date for row in forecast)
    history = run_sql(
        data_dir,
        f"SELECT batch_date, term_code FROM enrollment_changes WHERE batch_date < '{cutoff}'",
    )[1]
    totals = Counter(term for _, term in history if term is not None)
    history_days = (cutoff - min(day for day, _ in history)).days
    assert to_multiset(row[:2] for row in forecast) == to_multiset(
        (cutoff + timedelta(n), term) for n in range(7) for term in totals
    )
    error = sum(abs(row.predicted_rows - row.actual_rows) for row in forecast)
    assert error <= allowed * sum(
        abs(totals[row.term_code] / history_days - row.actual_rows) for row in forecast
    )


def test_forecast_does_not_leak_holdout_data(spark, small_dir):
    changes = Campus(spark, small_dir).changes()
    inflated = changes.union(changes.filter(F.col("batch_date") >= "2024-10-07"))
    predictions = [
        to_multiset(backtest_forecast(df, "term_code").drop("actual_rows"))
        for df in (changes, inflated)
    ]
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize("nights", [[0, 7], [0, 1, 9], [0, 60]])
def test_predictions_are_finite_with_sparse_history(spark, nights):
    rows = [(night(n), term) for n in nights for term in ("a", None)]
    changes = create_local_dataframe(spark, rows, "batch_date date, term string")
    predictions = [
        row.predicted_rows for row in backtest_forecast(changes, "term").collect()
    ]
    assert len(predictions) == 7
    assert all(math.isfinite(value) and value >= 0 for value in predictions)
