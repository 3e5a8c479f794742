"""Properties over generated inputs: order independence, hours summing to totals, paging, shares."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.operators import activity, applogs, reports
from shopstream.schemas import RAW_TABLES

DAY0 = 1772668800000  # 2026-03-05 00:00 UTC
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Generated start-up lines (made up): device, offset from DAY0 in ms, and whether the line is repeated.
startup = st.tuples(st.sampled_from(["a", "b", "c", "mid_77", " A "]), st.integers(-86_400_000, 86_400_000 - 1),
                    st.booleans())


def _lines(spark, items, shuffle_seed):
    rows = []
    for i, (mid, offset, repeat) in enumerate(items):
        row = (i + 1, DAY0 + offset, f'{{"mid":"{mid}","type":"startup","uid":"{i % 3}"}}')
        rows.append(row)
        if repeat:
            rows.append(row)
    random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, RAW_TABLES["app_log_lines"])


@SETTINGS
@given(items=st.lists(startup, min_size=1, max_size=40), seed=st.integers(0, 10))
def test_dau_ignores_order_and_repeats_and_hours_sum_to_the_day(spark, items, seed):
    ordered = activity.first_per_device_day(applogs.startup_logs(_lines(spark, items, 0)))
    shuffled = activity.first_per_device_day(applogs.startup_logs(_lines(spark, items, seed)))
    assert sorted(map(tuple, ordered.collect())) == sorted(map(tuple, shuffled.collect()))
    day = "2026-03-05"
    hours = reports.hourly_dau_comparison(ordered, day).collect()
    assert len(hours) == 24
    today = sum(r.today for r in hours)
    devices = {mid for mid, offset, _ in items if 0 <= offset}
    assert today == len(devices)
    yesterday = sum(r.yesterday for r in hours)
    assert yesterday == len({mid for mid, offset, _ in items if offset < 0})


hit = st.tuples(st.integers(0, 80), st.sampled_from(["F", "M", "f", "", None]), st.sampled_from(["耳机", "红色 耳机", "手机"]))
