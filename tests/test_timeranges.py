import datetime as dt
import random

from pyspark.sql import functions as F

from ordermill.operators.timeranges import split_time_range, split_windows_by_row_cap


def test_split_time_range_tiles(spark):
    ranges = spark.createDataFrame([("2026-07-01 00:00:00", "2026-08-01 00:00:00"),
                                    ("2026-07-01 00:00:00", "2026-07-15 00:00:00"),
                                    ("2026-07-01 00:00:00", "2026-07-01 00:00:00")], "s string, e string") \
        .select(F.col("s").cast("timestamp_ntz").alias("range_start"), F.col("e").cast("timestamp_ntz").alias("range_end"))
    out = split_time_range(ranges, max_days=7).orderBy("range_end", "n").collect()
    by = {}
    for r in out:
        by.setdefault((r.range_start, r.range_end), []).append((r.window_start, r.window_end))
    month = by[(dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1))]
    assert [w[0].day for w in month] == [1, 8, 15, 22, 29]
    assert month[-1][1] == dt.datetime(2026, 8, 1)
    assert len(by[(dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 15))]) == 2
    assert by[(dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1))] == [(dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 1))]


def _brute_split(times, r0, r1, step, cap, min_len):
    out = []

    def go(s, e):
        rows = sum(1 for t in times if s <= t < e)
        if rows >= cap and e - s >= 2 * min_len:
            mid = s + (e - s) // 2
            go(s, mid)
            go(mid, e)
        else:
            out.append((s, e, rows))

    s = r0
    while s < r1:
        go(s, min(s + step, r1))
        s += step
    return sorted(out)


def test_split_windows_by_row_cap_matches_recursive_halving(spark):
    random.seed(3)
    epoch = dt.datetime(1970, 1, 1)
    r0 = int((dt.datetime(2026, 5, 1) - epoch).total_seconds())
    r1 = int((dt.datetime(2026, 6, 1) - epoch).total_seconds())
    # a hot hour holding a third of the rows, the rest spread out
    times = [r0 + 86400 * 10 + random.randint(0, 3599) for _ in range(100)]
    times += [random.randint(r0, r1 - 1) for _ in range(200)]
    df = spark.createDataFrame([(epoch + dt.timedelta(seconds=t),) for t in times], "t timestamp_ntz")
    got = split_windows_by_row_cap(df, "t", "2026-05-01 00:00:00", "2026-06-01 00:00:00",
                                   max_rows=15, min_length_seconds=3600).collect()
    got = sorted((int((r.window_start - epoch).total_seconds()), int((r.window_end - epoch).total_seconds()), r.rows)
                 for r in got)
    assert got == _brute_split(times, r0, r1, 7 * 86400, 15, 3600)
    assert sum(g[2] for g in got) == len(times)
