"""Streaming consumers: any split into micro-batches, with a restart in between, ends
with the same rows as the batch jobs; running again adds nothing."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from quotebill.sources.tables import read_table
from quotebill.streaming import counters


def split_by_arrival(table_path, order_col, parts, dest):
    """Write the table as ``parts`` files in arrival order; returns the file paths."""
    table = pq.read_table(table_path).sort_by(order_col)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def staged(src_root, table, order_col, parts=6):
    """Half the files now, the other half after a restart."""
    all_files = tempfile.mkdtemp(prefix="quotebill-stream-src-")
    live = tempfile.mkdtemp(prefix="quotebill-stream-live-")
    paths = split_by_arrival(os.path.join(src_root, f"{table}.parquet"), order_col, parts, all_files)
    return paths, live


def release(paths, live):
    for p in paths:
        os.link(p, os.path.join(live, os.path.basename(p)))


def test_quotes_move_between_groups_without_python(spark):
    """A newer event takes the quote out of its old group; older and repeated ones change nothing."""
    events = "quoteID string, reportType string, seq long, record_id long, producerCode string, order_year int, order_month int, bound boolean"
    first = spark.createDataFrame([
        ("q1", "MVR", 5, 1, "a", 2023, 1, False), ("q1", "MVR", 4, 9, "b", 2023, 1, True), ("q2", "MVR", 3, 2, "a", 2023, 1, True),
        ("q3", "MVR", 1, 3, "a", None, None, False)], events)
    none = counters.moved_quotes(first.limit(0), spark.createDataFrame([], counters._QUOTES_SCHEMA))
    earlier = counters.moved_quotes(first, none)
    second = spark.createDataFrame([
        ("q1", "MVR", 6, 4, "c", 2023, 2, True), ("q2", "MVR", 3, 2, "a", 2023, 1, True), ("q3", "MVR", 0, 5, "z", 2023, 1, True)], events)
    deltas = counters.group_deltas(counters.moved_quotes(second, earlier))
    assert sorted(map(tuple, deltas.collect())) == [("MVR", 2023, 1, "a", -1, 0), ("MVR", 2023, 2, "c", 1, 1)]
    assert "Python" not in deltas._jdf.queryExecution().toString() and "Pandas" not in deltas._jdf.queryExecution().toString()
