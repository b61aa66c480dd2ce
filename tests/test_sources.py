"""Sources: downloads, cache files, universe, lookback, fallback, trades."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import download_rows, downloads
from marketspark.sources import universe as uni
from marketspark.sources.csv_files import file_rejects, scan_bars_csv
from marketspark.sources.downloads import merge_bar_loads, normalize_bars
from marketspark.sources.trades import resample_bars

T0 = dt.datetime(2025, 1, 6, 8, 0, 0)


def files(spark, rows):
    return spark.createDataFrame(
        [(p, b, T0 + dt.timedelta(minutes=i)) for i, (p, b) in enumerate(rows)],
        "path string, body string, modified_at timestamp")


# Cache file bodies made up for the tests: three header layouts, CRLF endings,
# an empty close, a bad number, a short line and a truncated last line.
STOCK = ("Date,Open,High,Low,Close,Volume,Dividends,Stock Splits\r\n"
         "2025-01-02 00:00:00-05:00,1,2,0.5,1.5,100,0.0,0.0\r\n"
         "2025-01-03 00:00:00-05:00,1,2,0.5,,100,0.0,0.0\r\n"
         "2025-01-06 00:00:00-05:00,1,2,0.5,1.7,1x0,0.0,0.0\r\n")
FUND = ("Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Capital Gains\n"
        "2025-01-02 00:00:00+09:00,1,2,0.5,3.5,100,0.0,0.0,0.25\n"
        "2025-01-03 00:00:00+09:00,1,2,0.5,3.6\n"
        "2025-13-03 00:00:00+09:00,1,2,0.5,3.6,100,0.0,0.0,0.0\n"
        "2025-01-06 00:00:00+09:00,1,2,0.5,3.")
INDEX = "Date,Open,High,Low,Close,Volume\n2025-01-02,5,6,4,5.5,7\n\n2025-01-03,5,6,4,5.6,8.0\n"


def test_header_drift_and_rejects(spark):
    f = files(spark, [("cache/abc_raw.csv", STOCK), ("cache/000412.TK_raw.csv", FUND),
                      ("x/IDX_raw.csv", INDEX)])
    rows = {(r["ticker"], r["line"]): r for r in scan_bars_csv(f).collect()}
    assert rows[("ABC", 1)]["close"] == 1.5 and rows[("ABC", 1)]["dividends"] == 0.0
    assert rows[("ABC", 2)]["close"] is None
    assert rows[("000412.TK", 1)]["capital_gains"] == 0.25
    assert rows[("000412.TK", 1)]["date"] == dt.date(2025, 1, 2)
    assert ("000412.TK", 4) not in rows
    assert rows[("IDX", 1)]["dividends"] is None and rows[("IDX", 1)]["volume"] == 7
    reasons = {(r["ticker"], r["line"]): r["reason"] for r in file_rejects(f).collect()}
    assert reasons == {("ABC", 2): "no_close", ("ABC", 3): "malformed",
                       ("000412.TK", 2): "malformed", ("000412.TK", 3): "no_date",
                       ("000412.TK", 4): "malformed", ("IDX", 2): "malformed"}


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_offsets_keep_written_day(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = []
        for off in ("-05:00", "-04:00", "+09:00"):
            rows += download_rows(1, T0, f"T{off[:3]}", [(dt.date(2025, 3, 10), 1.0)], off)
        got = {r["date"] for r in normalize_bars(downloads(spark, rows)).collect()}
        assert got == {dt.date(2025, 3, 10)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_newest_load_wins_and_repeats_count_once(spark):
    d = dt.date(2025, 1, 2)
    rows = (download_rows(1, T0, "AAA", [(d, 10.0)]) * 2
            + download_rows(2, T0 + dt.timedelta(days=1), " aaa", [(d, 9.0)])
            + [(3, T0, "AAA", None, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None),
               (3, T0, "AAA", "2025-01-03 00:00:00-05:00", 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, None)])
    out = normalize_bars(downloads(spark, rows)).collect()
    assert [(r["ticker"], r["close"], r["load_id"]) for r in out] == [("AAA", 9.0, 2)]


def test_merge_is_idempotent_and_order_free(spark, tmp_root):
    d1, d2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    a = download_rows(1, T0, "AAA", [(d1, 10.0), (d2, 11.0)])
    b = download_rows(2, T0 + dt.timedelta(days=1), "AAA", [(d1, 9.5)])
    other = download_rows(3, T0, "OTHR", [(d1, 1.0)])
    whole = merge_bar_loads(spark, downloads(spark, a + b), os.path.join(tmp_root, "whole"))
    table = os.path.join(tmp_root, "steps")
    for load in (b, a, other, a):
        step = merge_bar_loads(spark, downloads(spark, load), table)
    cols = ["ticker", "date", "close", "load_id", "loads", "first_loaded_at", "revised"]
    assert sorted(step.where("ticker = 'AAA'").select(*cols).collect()) == \
        sorted(whole.select(*cols).collect())
    assert step.where("ticker = 'OTHR'").count() == 1
    got = {r["date"]: (r["loads"], r["revised"], r["close"]) for r in whole.collect()}
    assert got == {d1: (2, True, 9.5), d2: (1, False, 11.0)}


def test_universe_cleaning(spark):
    req = spark.createDataFrame(
        [(1, T0, "1y", [" abc", "ABC\t", "", "  ", "xyz"]), (2, T0, None, ["Abc"])],
        "request_id bigint, requested_at timestamp, period string, symbols array<string>")
    assert sorted(r["ticker"] for r in uni.resolve_universe(req).collect()) == ["ABC", "XYZ"]


def test_lookback_month_end(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 2, 29)), ("A", dt.date(2024, 3, 1)), ("A", dt.date(2024, 3, 31))],
        "ticker string, date date")
    got = [r["date"] for r in uni.lookback_period(df, "1mo").orderBy("date").collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 31)]
    with pytest.raises(ValueError):
        uni.lookback_period(df, "7d")


def test_fallback_takes_whole_series_from_one_source(spark):
    live = downloads(spark, download_rows(1, T0, "BOTH", [(dt.date(2025, 1, 3), 1.0)]))
    f = files(spark, [("cache/BOTH_raw.csv", INDEX), ("cache/ONLY_raw.csv", INDEX)])
    series = uni.source_fallback(normalize_bars(live), uni.cached_bars(f))
    got = sorted((r["ticker"], r["date"], r["source"]) for r in series.collect())
    assert got == [("BOTH", dt.date(2025, 1, 3), "live"),
                   ("ONLY", dt.date(2025, 1, 2), "cached")]
    universe = spark.createDataFrame([("BOTH",), ("ONLY",), ("NONE",)], "ticker string")
    report = {r["ticker"]: (r["status"], r["rows"]) for r in
              uni.ingest_report(universe, series).collect()}
    assert report == {"BOTH": ("live", 1), "ONLY": ("cached", 1), "NONE": ("failed", 0)}


def test_resample_intervals(spark):
    # Made-up trades: a replayed delivery, an invalid price, equal timestamps.
    ts = dt.datetime(2026, 6, 1, 13, 30, 0)
    rows = [
        (1, "A", ts, 10.0, 5, ts), (1, "A", ts, 10.0, 5, ts + dt.timedelta(minutes=3)),
        (2, "A", ts, 11.0, 1, ts), (3, "A", ts + dt.timedelta(minutes=20), 9.0, 2, ts),
        (4, "A", ts + dt.timedelta(minutes=40), 0.0, 2, ts),
    ]
    trades = spark.createDataFrame(
        rows, "trade_id bigint, ticker string, ts timestamp, price double, size bigint, "
              "received_at timestamp")
    hourly = resample_bars(trades, "1h").collect()
    assert len(hourly) == 1
    h = hourly[0]
    assert (h["open"], h["close"], h["high"], h["low"], h["volume"], h["trades"]) == \
        (10.0, 9.0, 11.0, 9.0, 8, 3)
    assert len(resample_bars(trades, "15m").collect()) == 2
    # The same id at another price and size is another trade.
    reused = trades.where("trade_id = 1").selectExpr(
        "trade_id", "ticker", "ts", "price + 2 as price", "size + 1 as size", "received_at")
    h = resample_bars(trades.unionByName(reused), "1h").collect()[0]
    assert (h["open"], h["high"], h["volume"], h["trades"]) == (10.0, 12.0, 14, 4)
    with pytest.raises(ValueError):
        resample_bars(trades, "2h")


def test_dirty_input_order_does_not_matter(spark):
    d = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    rows = download_rows(1, T0, "D", [(x, 100.0 + i % 9) for i, x in enumerate(d)])
    df = downloads(spark, rows)
    a = normalize_bars(df).orderBy("date").collect()
    b = normalize_bars(df.orderBy(F.rand(1)).repartition(7)).orderBy("date").collect()
    assert a == b


def test_cache_folder_reads_like_the_table(spark, tmp_path):
    from marketspark.sources.csv_files import read_cache_folder

    for name, body in [("abc_raw.csv", STOCK), ("000412.TK_raw.csv", FUND), ("notes.txt", "x")]:
        (tmp_path / name).write_text(body)
    folder = read_cache_folder(spark, str(tmp_path))
    assert folder.count() == 2
    got = sorted((r["ticker"], r["line"], r["close"]) for r in scan_bars_csv(folder).collect())
    assert got == [("000412.TK", 1, 3.5), ("ABC", 1, 1.5), ("ABC", 2, None)]


def test_download_rejects_reasons(spark):
    from marketspark.sources.downloads import download_rejects

    # Made-up download rows: missing stamp, unreadable stamp, missing close, a zero close.
    rows = [(7, T0, "abc", None, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, None),
            (7, T0, "abc", "2025-02-30 00:00:00-05:00", 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, None),
            (7, T0, "abc", "2025-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, None, 1, 0.0, 0.0, None),
            (7, T0, "abc", "2025-01-03 00:00:00-05:00", 1.0, 1.0, 1.0, 0.0, 1, 0.0, 0.0, None)]
    got = sorted((r["raw"] or "", r["reason"], r["ref"], r["ticker"], r["line"])
                 for r in download_rejects(downloads(spark, rows)).collect())
    assert got == [("", "no_date", "7", "abc", None),
                   ("2025-01-02 00:00:00-05:00", "no_close", "7", "abc", None),
                   ("2025-02-30 00:00:00-05:00", "no_date", "7", "abc", None)]


def test_lookback_with_a_given_end(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 1, 15)), ("A", dt.date(2024, 6, 15)), ("B", dt.date(2024, 6, 1))],
        "ticker string, date date")
    got = sorted((r["ticker"], r["date"]) for r in
                 uni.lookback_period(df, "3mo", as_of="2024-06-10").collect())
    assert got == [("B", dt.date(2024, 6, 1))]
