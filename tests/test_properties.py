"""Property tests: indicator results ignore row order, partitioning and other tickers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import bar_rows, bars
from marketspark.functions.ema import ema
from marketspark.operators import indicators as ind

prices = st.lists(st.floats(min_value=1.0, max_value=1000.0, allow_nan=False), min_size=60,
                  max_size=120)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=200), st.integers(min_value=1, max_value=60))
def test_ema_matches_pandas(values, span):
    got = ema(values, span)
    want = pd.Series(values).ewm(span=span, adjust=False).mean().to_numpy()
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-6)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(prices, prices, st.integers(min_value=1, max_value=7), st.randoms(use_true_random=False))
def test_features_ignore_order_partitions_and_other_tickers(spark, a, b, parts, rnd):
    rows_a = bar_rows("A", a)
    rows_b = bar_rows("B", b)
    alone = ind.engineer_features(bars(spark, rows_a))
    mixed_rows = rows_a + rows_b
    rnd.shuffle(mixed_rows)
    mixed = ind.engineer_features(bars(spark, mixed_rows).repartition(parts))
    cols = ["date", "rsi", "momentum", "macd_diff", "vol_10d"]
    one = alone.select(*cols).orderBy("date").collect()
    both = mixed.where("ticker = 'A'").select(*cols).orderBy("date").collect()
    assert one == both
    bounds = mixed.agg(F.min("rsi"), F.max("rsi")).first()
    if bounds[0] is not None:
        assert 0.0 <= bounds[0] and bounds[1] <= 100.0
    ranks = ind.percentile_rank(ind.rolling_volatility(ind.returns(bars(spark, mixed_rows))))
    r = ranks.agg(*[F.min(c) for c in ["pr_ret_5d", "pr_ret_20d", "pr_vol_10d"]],
                  *[F.max(c) for c in ["pr_ret_5d", "pr_ret_20d", "pr_vol_10d"]]).first()
    assert all(v is None or 0.0 < v <= 1.0 for v in r)
