"""Exponential moving averages for one series, used inside grouped-map tasks.

Spark has no recursive window aggregate, and folding an array per row is
quadratic, so each series' EMAs are computed in one linear pass inside a
``groupBy(...).applyInPandas`` task. A series is one ticker's bars, bounded by
the trading calendar (about 250 per year), never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def ema(values: Sequence[float], span: int) -> np.ndarray:
    """``y0 = x0``, ``yt = (1 - a) * y(t-1) + a * xt`` with ``a = 2 / (span + 1)``.

    The recurrence is evaluated exactly as written, in float64, so results do
    not depend on how an optimiser would re-associate it.
    """
    alpha = 2.0 / (span + 1.0)
    keep = 1.0 - alpha
    out = np.empty(len(values), dtype=np.float64)
    y = None
    for i, x in enumerate(values):
        y = x if y is None else keep * y + alpha * x
        out[i] = y
    return out


def restarted_macd_diff(close: np.ndarray, starts: np.ndarray, fast: int = 12, slow: int = 26,
                        signal: int = 9) -> np.ndarray:
    """``macd_diff`` of every row when the means are seeded at that row's own ``starts`` row.

    All rows advance together, one row per step, through the recurrence of ``ema``.
    """
    def step(mean: np.ndarray, x: np.ndarray, span: int) -> np.ndarray:
        alpha = 2.0 / (span + 1.0)
        return (1.0 - alpha) * mean + alpha * x

    rows = np.arange(close.size)
    quick = close[starts].astype(np.float64)
    calm, smooth = quick.copy(), np.zeros(close.size)
    for ahead in range(1, int((rows - starts).max(initial=0)) + 1):
        live = np.flatnonzero(starts + ahead <= rows)
        x = close[starts[live] + ahead]
        quick[live] = step(quick[live], x, fast)
        calm[live] = step(calm[live], x, slow)
        smooth[live] = step(smooth[live], quick[live] - calm[live], signal)
    return quick - calm - smooth


def macd_columns(close: Sequence[float], fast: int = 12, slow: int = 26,
                 signal: int = 9) -> dict[str, np.ndarray]:
    """EMAs of close, the MACD line, its signal line and their difference."""
    ema_fast = ema(close, fast)
    ema_slow = ema(close, slow)
    line = ema_fast - ema_slow
    sig = ema(line.tolist(), signal)
    return {
        f"ema_{fast}": ema_fast,
        f"ema_{slow}": ema_slow,
        "macd_line": line,
        "macd_signal": sig,
        "macd_diff": line - sig,
    }
