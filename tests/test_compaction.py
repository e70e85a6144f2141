"""Compacted delivery streams: one snapshot per ten deliveries, with stops at the worst moments."""

import os

import pytest
from pyspark.sql import functions as F

from labelkit.operators.curation import blocked_lookup
from labelkit.operators.vocabulary import Vocabulary
from labelkit.sources.tables import DataSet
from labelkit.streaming import compaction
from labelkit.streaming.compaction import COMPACTED_LABEL_SETS_SQL, CompactedLabelSets, compact_deliveries
from labelkit.streaming.deliveries import read_deliveries
from tests.sqlcheck import assert_matches
from tests.test_streaming import land

@pytest.fixture()
def stream(spark, small, scratch):
    ds = DataSet(spark, small)
    vocab, blocked = Vocabulary(ds.class_vocab), blocked_lookup(ds.blocked_images)
    return lambda files, **more: compact_deliveries(spark, read_deliveries(spark, f"{scratch}/inbox", files), vocab, blocked, f"{scratch}/state", **more)


def parts(scratch, name):
    folder = f"{scratch}/state/{name}"
    return sorted(int(p.split("=")[1]) for p in os.listdir(folder) if "=" in p)


def test_one_snapshot_per_ten_deliveries(spark, small, scratch, stream):
    land(small, f"{scratch}/inbox", 1, 23)
    state = stream(1, last=False)
    listed = spark.read.parquet(f"{scratch}/state/published").orderBy("snapshot").collect()
    assert [(r.snapshot, r.deliveries) for r in listed] == [(1, 10), (2, 20)]
    # Only the newest snapshot and the log behind it are left.
    assert parts(scratch, "snapshots/sets") == [listed[-1].batch_id]
    assert parts(scratch, "log/sets") == [listed[-1].batch_id + i for i in (1, 2, 3)]
    assert state.statistics().agg(F.max("changed_in")).first()[0] == 3


def test_stops_lose_and_repeat_nothing(spark, small, scratch, stream, monkeypatch):
    """The run is stopped before a snapshot is published, then after it is but before Spark has noted the batch."""
    land(small, f"{scratch}/inbox", 1, 70)
    write = compaction.write_batch

    def stop_before(df, path, batch):
        if path.endswith("/published"):
            raise RuntimeError("stopped")
        write(df, path, batch)

    def stop_after(df, path, batch):
        write(df, path, batch)
        if path.endswith("/published"):
            raise RuntimeError("stopped")

    for stop in (stop_before, stop_after):
        with monkeypatch.context() as patch:
            patch.setattr(compaction, "write_batch", stop)
            with pytest.raises(Exception, match="stopped"):
                stream(7, last=False)
    stream(7, last=False)
    land(small, f"{scratch}/inbox", 71, 400)
    assert_matches(stream(25).statistics(), COMPACTED_LABEL_SETS_SQL, small)
    again = stream(25)
    assert_matches(again.statistics(), COMPACTED_LABEL_SETS_SQL, small)
    assert isinstance(again, CompactedLabelSets) and again.published() == again.progress()
