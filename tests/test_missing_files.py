"""Alarms for missing sales files: one for each day without a file in time, however the stream is cut."""

import datetime as dt
import os
import random

import pytest

from goldleaf.sources.warehouse import Warehouse
from goldleaf.streaming import missing_files
from goldleaf.streaming.missing_files import note_arrivals, raised_alarms, watch_sales_files
from goldleaf.streaming.sales_feed import LINE_SCHEMA

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 1)


def deliveries():
    """Made-up files: on time, exactly due, a moment late, days late, never, dated before the first one, and undated."""
    came = {0: 20, 1: 30, 2: 30 + 1 / 3600, 4: 26, 5: 90, 8: 29, 9: 25, -3: 24 * 13, 13: 30}
    files = [(f"sales_details_{START + d * DAY:%Y%m%d}_001_000.csv", START + d * DAY + dt.timedelta(hours=h)) for d, h in came.items()]
    files += [("sales_details_20261399_001_000.csv", START + 11 * DAY), ("notes.csv", START + 15 * DAY), files[0][:1] + (START + 3 * DAY,)]
    return sorted(files, key=lambda f: f[1])


def expected(files, hours=30):
    days = {}
    for name, at in files:
        try:
            day = dt.datetime.strptime(name[14:22], "%Y%m%d")
        except ValueError:
            continue
        days[day] = min(at, days.get(day, at))
    last, day, out = max(at for _, at in files), min(days), []
    while day <= last:
        due = day + dt.timedelta(hours=hours)
        if last > due and not (day in days and days[day] <= due):
            out.append((day.date(), due))
        day += DAY
    return out


def alarms(warehouse):
    return sorted(tuple(r) for r in raised_alarms(warehouse).collect())


@pytest.mark.parametrize("per_batch", [1, 4])
def test_stopped_stream_raises_each_alarm_once(spark, scratch, monkeypatch, per_batch):
    files = deliveries()
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    folder, checkpoint = os.path.join(scratch, "lines"), os.path.join(scratch, "checkpoint")
    watch = lambda: watch_sales_files(Warehouse(spark, warehouse.root), folder, checkpoint, files_per_batch=per_batch).awaitTermination()
    rng = random.Random(per_batch)
    for start in range(0, len(files), 5):
        for name, at in files[start : start + 5]:
            rows = [(name, at, n, "text") for n in range(1, rng.randrange(2, 5))]
            spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        if start == 5:  # this run breaks off after its alarms are stored, before the stream notes the batch as done
            with monkeypatch.context() as patch:
                def broken(*args):
                    note_arrivals(*args)
                    raise RuntimeError("stopped")

                patch.setattr(missing_files, "note_arrivals", broken)
                with pytest.raises(Exception, match="stopped"):
                    watch()
        watch()
        assert alarms(warehouse) == expected(files[: start + 5])
    assert len(alarms(warehouse)) > 5


def test_no_alarm_without_a_dated_or_due_file(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"))
    warehouse.append_ops(missing_files.ALARMS, spark.createDataFrame([], missing_files.ALARMS_SCHEMA))
    for rows in ([], [("a.csv", START, 1, None), (None, None, None, None)], [("sales_details_20260301_1.csv", START, 1, "")]):
        note_arrivals(warehouse, spark.createDataFrame(rows, LINE_SCHEMA))
        assert alarms(warehouse) == []
