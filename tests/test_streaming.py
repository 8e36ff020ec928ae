"""Streaming jobs: stream equals batch, however the input is cut into files; failure isolation."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
from logflow.plans import loads
from logflow.sources.archive import kafka_stream_options


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_archive(small_dir, tmp_path_factory):
    """The archive cut into several files (in a shuffled order), read as a stream of micro-batches."""
    table = pq.read_table(f"{small_dir}/topic_messages.parquet")
    folder = tmp_path_factory.mktemp("archive")
    n = table.num_rows
    cuts = [0, n // 5, n // 2, (3 * n) // 4, n]
    for i in range(len(cuts) - 1):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), str(folder / f"part-{i:03d}.parquet"))
    for name in ("route_fields", "offset_commits", "partition_bounds"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}.parquet"), str(folder.parent / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def newest_first(small_dir, tmp_path_factory):
    """The archive in four files, newest deliveries first, so that each later batch is older."""
    folder = tmp_path_factory.mktemp("reversed")
    table = pq.read_table(f"{small_dir}/topic_messages.parquet").sort_by([("timestamp", "descending")])
    (folder / "topic_messages.parquet").mkdir()
    size = -(-table.num_rows // 4)
    for i in range(4):
        path = folder / "topic_messages.parquet" / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), str(path))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    pq.write_table(pq.read_table(f"{small_dir}/route_fields.parquet"), str(folder / "route_fields.parquet"))
    return str(folder)


def test_each_broker_query_subscribes_to_its_topic():
    options = kafka_stream_options("broker:9092", ["a"], starting_offsets="earliest", max_offsets_per_trigger=10)
    assert options["subscribe"] == "a" and options["startingOffsets"] == "earliest" and options["maxOffsetsPerTrigger"] == "10"


REPLAY = ["online_requests", "debug_tap_a"]
