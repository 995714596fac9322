"""Streams over the statement feed: same results as batch, stable on restart."""

import math
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.operators import statements as ST
from panelcraft.streaming import ingest as ING
from panelcraft.streaming import keyed_tables as KT
from panelcraft.streaming import summary as SUM


@pytest.fixture(scope="module")
def feed(odd):
    """The odd statement table split into three files, read one per batch."""
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    table = pq.read_table(f"{odd}/train_statements.parquet")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"part-{i}.parquet")
    return str(folder)


def test_ingest_keeps_each_statement_once_across_batches_and_restarts(spark, odd, feed):
    paths = ING.StreamPaths(tempfile.mkdtemp(prefix="run-"))
    stream = ING.statement_stream(spark, feed, "part-*.parquet")
    ING.ingest(spark, stream, paths)
    first = ING.clean_table(spark, paths)
    ING.ingest(spark, ING.statement_stream(spark, feed, "part-*.parquet"), paths)
    again = ING.clean_table(spark, paths)
    stmts, spec = jobs.train_statements(spark, odd)
    want = ST.distinct_statements(stmts, spec).select("statement_id")
    assert first.count() == want.count() == again.count()
    assert first.select("statement_id").distinct().count() == first.count()
    long = ING.clean_long(first)
    assert long.count() == first.count() * 115
    quarantined = spark.read.parquet(*[
        str(p) for p in Path(paths.quarantine).glob("batch=*/v*") if (p / "_SUCCESS").exists()])
    assert quarantined.where(F.col("customer_ID").isNull()).count() > 0
    reported = jobs.validate_statements(spark, odd).select("statement_id")
    caught = quarantined.select("statement_id").distinct()
    assert reported.exceptAll(caught).count() == 0 == caught.exceptAll(reported).count()


def test_summary_matches_a_batch_computation(spark, odd, feed):
    root = tempfile.mkdtemp(prefix="run-")
    SUM.summarize(spark, ING.statement_stream(spark, feed, "part-*.parquet"), root)
    SUM.summarize(spark, ING.statement_stream(spark, feed, "part-*.parquet"), root)
    got = {r.customer_ID: r for r in SUM.current_summary(spark, root).collect()}
    stmts, spec = jobs.train_statements(spark, odd)
    counts = {r.customer_ID: r for r in jobs.statement_counts(spark, odd).collect()}
    late = {}
    for r in ST.late_statements(stmts, spec).collect():
        late[r.customer_ID] = late.get(r.customer_ID, 0) + 1
    latest = {r.customer_ID: r.value for r in jobs.latest_statements(spark, odd).collect()
              if r.feature == "P_2"}
    assert set(got) == set(counts)
    for k, r in got.items():
        assert r.statements == counts[k].statements
        assert r.dated_statements == counts[k].S_2_Count
        assert r.late_statements == late.get(k, 0)
        assert r.latest_P_2 == latest[k]


def test_batches_rewrite_only_the_partitions_they_touch(spark):
    rows = lambda pairs: spark.createDataFrame(pairs, "customer_ID string, v int")
    table = KT.KeyedTable(spark, tempfile.mkdtemp(prefix="run-") + "/table", "customer_ID", partitions=8)
    first = rows([(f"c{i}", i) for i in range(40)])
    KT.upsert(table, first, first.select("customer_ID"), table.parts_of(first), 0)
    before = table.read().inputFiles()
    change = rows([("c3", -3), ("new", 1)])
    parts = table.parts_of(change)
    for _ in range(2):  # the second time as after a stop: no effect
        KT.upsert(table, change, change.select("customer_ID"), parts, 1)
    want = {f"c{i}": i for i in range(40)} | {"c3": -3, "new": 1}
    assert sorted(table.read().collect()) == sorted(want.items())
    kept = set(before) & set(table.read().inputFiles())
    assert len(kept) == len([f for f in before if int(f.split("key_part=")[1].split("/")[0]) not in parts]) > 0
    assert sorted(table.read(upto=0).collect()) == sorted(first.collect())


def test_appended_partitions_are_merged_when_they_have_many_pieces(spark):
    table = KT.KeyedTable(spark, tempfile.mkdtemp(prefix="run-") + "/table", "k", partitions=2, max_pieces=2)
    for batch in range(4):
        table.append(spark.createDataFrame([(k, batch) for k in range(6)], "k int, v int"), batch)
    assert sorted(table.read().collect()) == [(k, b) for k in range(6) for b in range(4)]
    assert len({f.rsplit("/", 1)[0] for f in table.read().inputFiles()}) <= 2 * 2


def test_a_backlog_of_many_files_is_taken_in_few_batches(spark, odd):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    table = pq.read_table(f"{odd}/train_statements.parquet").slice(0, 22)
    for i in range(11):
        pq.write_table(table.slice(2 * i, 2), folder / f"part-{i}.parquet")
    sizes = []
    stream = ING.statement_stream(spark, str(folder), "part-*.parquet")
    (stream.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
     .option("checkpointLocation", tempfile.mkdtemp(prefix="run-"))
     .trigger(availableNow=True).start().awaitTermination())
    assert sum(sizes) == 22 and len(sizes) == ING.BACKLOG_BATCHES
