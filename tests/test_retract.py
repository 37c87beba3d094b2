"""Withdrawing a run leaves the tables that the other runs alone would have built."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinlake.plans import jobs, refresh, retract, silver
from coinlake.plans import reference_sql as R
from coinlake.schemas import GOLD_KEYS
from coinlake.session import RunContext
from coinlake.sources.bookmarks import BookmarkStore
from coinlake.sources.versions import read_current
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

STAMPS = ("silver_processed_timestamp", "gold_processed_timestamp")


def test_withdrawn_run_leaves_no_trace(spark, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "new_work_dir", lambda s, name, make=jobs.new_work_dir: made.append(make(s, name)) or made[-1])
    root = data_dir("odd")
    changes = jobs.retract_run(spark, root)
    assert_same_rows(changes, duck(root).execute(R.RETRACT_RUN).df())
    lake = made[0]
    run_id, = retract.withdrawn_runs(spark, lake, finished=True)

    class Others(jobs.Lake):
        def raw(self, name):
            return super().raw(name).filter(~F.col("pipeline_run_id").eqNullSafe(F.lit(run_id)))

    others, same = Others(spark, root), {}
    for table in silver.SPECS:
        same[table] = (read_current(spark, f"{lake}/{table}"), others.silver(table))
    for name in GOLD_KEYS:
        same[name] = (refresh.read_gold(spark, lake, name), getattr(others, name)())
    for now, wanted in same.values():
        assert_same_rows(now, wanted.toPandas(), STAMPS)

    whole = jobs.Lake(spark, root)
    bronze = {spec.source: whole.raw(spec.source) for spec in silver.SPECS.values()}
    assert retract.retract_run(spark, lake, bronze, run_id, RunContext()).isEmpty()
    spec = silver.SPECS["market_snapshot"]
    again = silver.load_silver(spark, spec, retract.accepted(bronze[spec.source], lake), f"{lake}/{spec.table}", BookmarkStore(spark, f"{lake}/bookmarks"), RunContext())
    assert again.bronze_rows > 0 and again.inserted_rows == 0
