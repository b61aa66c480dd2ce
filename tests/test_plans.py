"""Physical plan shape of the main queries."""

from __future__ import annotations

import re

from builders import data_dir
from marketspark.plans import runs


def physical(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning)", plan)


def test_detect_anomalies_uses_three_exchanges(spark):
    plan = physical(runs.run_detect_anomalies(spark, data_dir("sf0.01")))
    found = exchanges(plan)
    assert len(found) == 3, found
    assert plan.count("REPARTITION_BY_NUM") == 2
    assert plan.count("FlatMapGroupsInPandas") == 2
    assert "SinglePartition" not in plan


def test_windows_always_partition(spark):
    for name in ["engineer_features", "ticker_summary", "chart_window", "replay_scheduled_runs"]:
        plan = physical(getattr(runs, f"run_{name}")(spark, data_dir("sf0.01")))
        for spec in re.findall(r"windowspecdefinition\(([^,]*),", plan):
            assert not spec.startswith("specifiedwindowframe"), (name, spec)
        assert "SinglePartition" not in plan, name


def test_top_k_and_group_limit(spark):
    root = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in physical(runs.run_top_anomalies(spark, root))
    assert "TakeOrderedAndProject" in physical(runs.run_macd_crossovers(spark, root))
    assert "WindowGroupLimit" in physical(runs.run_chart_window(spark, root))


def test_trades_pre_aggregate_before_shuffle(spark):
    plan = physical(runs.run_resample_bars(spark, data_dir("sf0.01")))
    assert "partial_min" in plan and "partial_sum" in plan
    assert "hashpartitioning(trade_id" in plan
