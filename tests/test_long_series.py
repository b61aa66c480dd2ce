"""Series cut into blocks give what they give in one piece. All series are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.functions.ema import macd_columns
from marketspark.operators.anomalies import (detect_anomalies, drawn_rows, isolation_forest_fit,
                                             isolation_forest_score)
from marketspark.operators.indicators import LOOK_BACK, engineer_features, fixed_indicators, percentile_rank_of
from marketspark.operators.long_series import (exponential_means, in_parts, percentile_ranks, quantiles,
                                               value_positions)

MEANS = ["ema_12", "ema_26", "macd_line", "macd_signal", "macd_diff"]


@pytest.fixture(scope="module", autouse=True)
def small_partitions(spark):
    """Partitions of these small series are not merged, so that tests see how rows are spread."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def minutes(spark):
    """One ticker with 60,000 one-minute bars, and a short one."""
    step = F.randn(3) / 50
    long = spark.range(60_000).select(F.lit("LONG").alias("ticker"), "id", step.alias("step"))
    short = spark.range(30).select(F.lit("SHRT").alias("ticker"), "id", step.alias("step"))
    at = F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 60_000_000).alias("at")
    close = F.lit(100.0) + F.sin(F.col("id") / 500.0) * 20 + F.col("step")
    return long.union(short).select("ticker", at, close.alias("close"), F.round("step", 3).alias("step")).persist()


def test_means_of_a_cut_series_equal_the_recursion(minutes):
    means = exponential_means(minutes, ["ticker"], "at").persist()
    assert means.where("ticker = 'LONG'").select(F.spark_partition_id()).distinct().count() > 1
    rows = means.orderBy("at").collect()
    for ticker, n in (("LONG", 60_000), ("SHRT", 30)):
        mine = [r for r in rows if r["ticker"] == ticker]
        assert len(mine) == n
        want = macd_columns([r["close"] for r in mine])
        for name in MEANS:
            np.testing.assert_allclose([r[name] for r in mine], want[name], rtol=0, atol=1e-9)


def test_means_of_daily_rows(spark):
    closes = [100 + (i * 37 % 101) / 7 for i in range(900)]
    days = spark.createDataFrame([("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), c) for i, c in enumerate(closes)],
                                 "ticker string, date date, close double")
    got = exponential_means(days, ["ticker"], "date").orderBy("date").collect()
    np.testing.assert_allclose([r["macd_diff"] for r in got], macd_columns(closes)["macd_diff"], rtol=0, atol=1e-9)


@pytest.mark.parametrize("part_rows", [LOOK_BACK, 1_000])
def test_rolling_windows_of_parts_equal_those_of_the_series(minutes, part_rows):
    rows = minutes.where(F.col("at") < F.timestamp_micros(F.lit(1_700_000_000_000_000 + 5_000 * 60_000_000))).withColumn(
        "volume", F.pmod(F.xxhash64("at"), F.lit(1000)))
    whole = fixed_indicators(rows, ["ticker"], "at")
    parts = in_parts(rows, ["ticker"], "at", LOOK_BACK, lambda part, keys: fixed_indicators(part, keys, "at"), part_rows)
    assert parts.columns == whole.columns and parts.count() == 5_030
    assert parts.exceptAll(whole).isEmpty()
    assert parts.select(F.spark_partition_id()).distinct().count() > 1


def test_parts_shorter_than_their_windows_are_refused(minutes):
    with pytest.raises(ValueError, match="10 rows"):
        in_parts(minutes, ["ticker"], "at", LOOK_BACK, lambda part, keys: part, 10)


def test_ranks_equal_those_of_a_whole_sort(spark, minutes):
    # A third of the values are equal, some are missing, and 0 and both signs occur.
    x = F.when(F.second("at") % 2 == 1, None).when(F.minute("at") % 3 == 0, F.lit(0.0)).otherwise(F.col("step"))
    rows = minutes.withColumn("x", F.when(F.minute("at") % 17 == 5, None).otherwise(x))
    got = percentile_ranks(rows, ["ticker"], ["x"]).select("ticker", "at", "pr_x")
    want = rows.select("ticker", "at", percentile_rank_of("x").alias("pr_x"))
    assert got.exceptAll(want).isEmpty() and got.count() == want.count()
    assert value_positions(rows, ["ticker"], "x").where("ticker = 'LONG'").agg(F.sum("peers")).first()[0] == \
        rows.where("ticker = 'LONG'").agg(F.count("x")).first()[0]


@pytest.mark.parametrize("p", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_are_exact(minutes, p):
    got = quantiles(minutes, ["ticker"], "step", p)
    want = minutes.groupBy("ticker").agg(F.percentile("step", F.lit(p)).alias("quantile"))
    assert dict(got.collect()) == pytest.approx(dict(want.collect()), abs=1e-15)


def test_analysis_in_several_tasks_equals_that_in_one(spark, minutes):
    bars = minutes.where(F.col("at") < F.timestamp_micros(F.lit(1_700_000_000_000_000 + 3_000 * 60_000_000))).select(
        "ticker", "at", *[F.col("close").alias(c) for c in ("open", "high", "low", "close")],
        F.pmod(F.xxhash64("at"), F.lit(1000)).alias("volume"),
        *[F.lit(None).cast("double").alias(c) for c in ("dividends", "stock_splits", "capital_gains")])
    one, many = (detect_anomalies(engineer_features(bars, order="at", long_series=long), order="at", n_trees=20,
                                  long_series=long).orderBy("at").collect() for long in (False, True))
    assert [r["at"] for r in one] == [r["at"] for r in many] and len(one) == 2_951
    for name in ("momentum", "macd_diff", "anomaly_score"):
        np.testing.assert_allclose([r[name] for r in many], [r[name] for r in one], rtol=0, atol=1e-9)
    assert [r["anomaly_type"] for r in one] == [r["anomaly_type"] for r in many]


def test_forest_of_a_long_series_gets_part_of_it(spark, minutes):
    z = minutes.select("ticker", "at", F.col("close").alias("z_close"))
    drawn = drawn_rows(z, ["ticker"], "at", 2_000, seed=1).groupBy("ticker").count()
    sizes = dict(drawn.collect())
    assert sizes["SHRT"] == 30 and 1_700 < sizes["LONG"] < 2_300
    forest = isolation_forest_fit(z, order="at", features=["z_close"], n_trees=5).persist()
    assert {r["leaf_rows"] for r in forest.where("ticker = 'LONG'").collect()} == {256}
    whole, dealt = (isolation_forest_score(z, forest, features=["z_close"], rows_a_task=n) for n in (100_000, 9_000))
    assert dealt.exceptAll(whole).isEmpty() and dealt.count() == 60_030
