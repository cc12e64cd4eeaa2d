"""The streamed daily click totals: restart from the checkpoint without double counting."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

from catalexis.streaming import clicks as streams

SCHEMA = "query string, query_normalised string, sku bigint, freq bigint, click_day timestamp, loaded_at timestamp"


def _rows():
    """Made-up clicks over six arrival weeks, with late rows and one exact repeat."""
    base = datetime(2026, 7, 1)
    rows = []
    for i in range(90):
        day = base + timedelta(days=(i * 3) % 35)
        loaded = day + timedelta(days=(i * 11) % 41, hours=1)
        rows.append((["Red Shirt!", "red shirt", "blue jeans", "SHIRT"][i % 4], None, 10 + i % 4, i % 3, day, loaded))
    rows.append(rows[5])
    return rows


def _expected(rows):
    seen, out = set(), defaultdict(lambda: [0, set(), 0])
    for r in rows:
        if r in seen:
            continue
        seen.add(r)
        q = " ".join(re.findall(r"\w+", r[0].lower()))
        t = out[(q, r[4])]
        t[0] += r[3]
        if r[3] > 0:
            t[1].add(r[2])
        t[2] += 1
    return {k: (v[0], len(v[1]), v[2]) for k, v in out.items()}


def test_restart_resumes_without_double_counting(spark):
    rows = _rows()
    start = min(r[5] for r in rows)
    weeks = defaultdict(list)
    for r in rows:
        weeks[(r[5] - start).days // 7].append(r)
    run = tempfile.mkdtemp(prefix="catalexis-stream-")
    landing, state = os.path.join(run, "landing"), os.path.join(run, "state")

    def land(ws):
        for w in ws:
            spark.createDataFrame(weeks[w], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"week={w:04d}"))

    ordered = sorted(weeks)
    half = len(ordered) // 2
    land(ordered[:half])
    path = streams.stream_click_totals(spark, landing, state)
    land(ordered[half:])
    streams.stream_click_totals(spark, landing, state)
    streams.stream_click_totals(spark, landing, state)  # nothing new: no change
    got = {
        (r.query_normalised, r.click_day): (r.clicks, r.products, r.rows)
        for r in streams.streamed_daily_totals(spark, path).collect()
    }
    assert got == _expected(rows)
