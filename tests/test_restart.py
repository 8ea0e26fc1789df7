"""Stage tables of an analysis that was stopped, taken up again by another session."""

from __future__ import annotations

import logging

import pytest
from pyspark.sql import functions as F

from gapatlas import storage
from gapatlas.plans import pipeline
from gapatlas.sources import tables

STAGES = ["vehicles", "tracts", "frequent_stops", "coverage", "summary"]


def test_stopped_run_is_resumed_where_it_stopped(spark, small_dir, monkeypatch):
    whole = pipeline.Stages(spark, small_dir, storage.fresh_dir(spark, "restart"))
    expected = sorted(whole.summary().collect())
    assert sorted(whole.ran) == sorted(STAGES)

    def stopped(df, path, *_):
        """Half of a stage is written, then the job ends."""
        df.where(F.xxhash64("GEOID") % 2 == 0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        raise KeyboardInterrupt

    out, write = storage.fresh_dir(spark, "restart"), storage.write_parquet
    with pytest.raises(KeyboardInterrupt), monkeypatch.context() as m:
        m.setattr(storage, "write_parquet", lambda df, path, *a: (stopped if path.endswith("/coverage") else write)(df, path, *a))
        pipeline.Stages(spark, small_dir, out).summary()
    assert storage.exists(spark, f"{out}/coverage") and not storage.is_complete(spark, f"{out}/coverage")

    resumed = pipeline.Stages(spark.newSession(), small_dir, out)
    assert sorted(resumed.summary().collect()) == expected
    assert resumed.ran == ["coverage", "summary"]
    again = pipeline.Stages(spark.newSession(), small_dir, out)
    assert sorted(again.summary().collect()) == expected and again.ran == []


def test_feeds_without_stops_are_told_from_the_main_scan(spark, small_dir, tmp_path, caplog):
    for name in pipeline.INPUT_TABLES:
        df = tables.table(spark, small_dir, name)
        (df.where("feed != 'rail'") if name == tables.GTFS_STOPS else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    with caplog.at_level(logging.WARNING):
        stops = pipeline.Stages(spark, str(tmp_path), storage.fresh_dir(spark, "restart")).frequent_stops()
    assert "rail" in caplog.text and stops.where("feed = 'rail'").isEmpty() and not stops.isEmpty()
