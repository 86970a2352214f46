"""Samples with replacement, and reading a message feed from stored offsets."""

import uuid

import pytest
from quarry.streaming.camera import messages_from_offsets, process_from_offsets


def test_stopped_run_is_repeated_without_loss(spark, tmp_out):
    # Broker messages made up for the test.
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    feed = lambda offsets: spark.createDataFrame([("t", p, o, None, None, b"m") for p, o in offsets], schema)
    table = f"next_{uuid.uuid4().hex[:8]}"
    run = lambda n, offsets: process_from_offsets(feed(offsets), n, f"{tmp_out}/out", table, f"{tmp_out}/offsets")
    run(1, [(0, 3), (0, 3), (0, 4)])
    later = [(0, 2), (0, 4), (0, 5), (1, 0)]
    # The second run stops after writing its rows: its offsets are not stored.
    messages_from_offsets(feed(later), table).write.parquet(f"{tmp_out}/out/run=2")
    run(2, later)
    run(3, later)
    got = spark.read.parquet(f"{tmp_out}/out").select("run", "partition", "offset").collect()
    assert sorted(map(tuple, got)) == [(1, 0, 3), (1, 0, 4), (2, 0, 5), (2, 1, 0)]
