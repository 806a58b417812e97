"""Bucketed operators against brute force on random made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import asof
from keyedflow.operators.asof import asof_lookup, last_before
from keyedflow.operators.lateness import with_stream_time
from keyedflow.operators.running import running_sum
from keyedflow.sources import kept
from tests.conftest import at

ROWS = "k string, ts timestamp, partition int, offset bigint"


@pytest.mark.parametrize("busy_records", [asof.BUSY_RECORDS, 100, 0])
def test_asof_lookup_matches_brute_force(spark, monkeypatch, busy_records):
    monkeypatch.setattr(asof, "BUSY_RECORDS", busy_records)
    rnd = random.Random(7)
    keys = ["hot"] * 8 + ["a", "b", None]
    events, changes = [], []
    for i in range(400):
        events.append((rnd.choice(keys), at(rnd.randint(0, 900)), rnd.randint(0, 2), i))
    for i in range(60):
        v = rnd.choice(["r1", "r2", "", None])
        changes.append((rnd.choice(keys[7:]), at(rnd.randint(0, 900)), rnd.randint(0, 2), 1000 + i, v))
    ev = spark.createDataFrame(events, ROWS)
    ch = spark.createDataFrame(changes, ROWS + ", v string")
    got = {
        (r.partition, r.offset): (r.found.v if r.found else None)
        for r in asof_lookup(ev, ch, "k", "k", ["v"], F.col("v").isNull(), "found", bucket_seconds=30).collect()
    }

    def order(ts, side, p, o):
        return (ts, side, p, o)

    want = {}
    for k, ts, p, o in events:
        best = None
        for ck, cts, cp, co, v in changes:
            if k is not None and ck == k and order(cts, 0, cp, co) < order(ts, 1, p, o):
                if best is None or order(cts, 0, cp, co) > best[0]:
                    best = (order(cts, 0, cp, co), v)
        want[(p, o)] = None if best is None else best[1]
    assert got == want


def test_events_of_keys_with_few_records_are_shuffled_once(spark):
    ev = spark.range(2000).selectExpr("cast(id % 50 as string) k", "timestamp_seconds(id * 60) ts", "0 partition", "id offset")
    ch = ev.where("offset < 100").withColumn("v", F.col("k"))
    found = asof_lookup(ev, ch, "k", "k", ["v"], F.lit(False), "found")
    assert found.where("found.v = k").count() == 2000 and len(found.collect()) == 2000
    # Only the plan as it was run counts: steps for busy keys drop out of it.
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(_k") == 1


def test_busy_keys_count_events_and_changes(spark, monkeypatch):
    monkeypatch.setattr(asof, "BUSY_RECORDS", 10)
    few, many = spark.range(3).selectExpr("id"), spark.range(12).selectExpr("if(id < 10, 1L, null)")
    assert [r._busy for r in asof.busy_keys(few, many).collect()] == [1]


def test_earlier_changes_hold_until_the_first_new_one(spark):
    change = "struct<_deleted:boolean,v:string>"
    rows = [("a", 0, 1, at(1), None), ("a", 0, 0, at(2), (False, "new")), ("a", 0, 1, at(3), None), ("a", 5, 1, at(50), None), ("b", 5, 1, at(51), None)]
    both = spark.createDataFrame([(*r, 0, i) for i, r in enumerate(rows)], f"_k string, _b bigint, _side int, ts timestamp, _v {change}, partition int, offset bigint")
    earlier = spark.createDataFrame([("a", (False, "old")), ("c", (False, "other"))], f"_k string, _v {change}")
    got = {r.offset: r._found and r._found.v for r in last_before(both, earlier).collect()}
    assert got == {0: "old", 2: "new", 3: "new", 4: None}


def test_running_sum_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "a"]), at(rnd.randint(0, 600)), rnd.randint(0, 3), i, rnd.randint(-5, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, ROWS + ", v bigint")
    got = {(r.partition, r.offset): r.total for r in running_sum(df, "k", "v", "total", bucket_seconds=45).collect()}
    want = {}
    for k, ts, p, o, v in rows:
        want[(p, o)] = sum(v2 for k2, ts2, p2, o2, v2 in rows if k2 == k and (ts2, p2, o2) <= (ts, p, o))
    assert got == want


def test_stream_time_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(None, at(rnd.randint(0, 100000)), rnd.randint(0, 2), i) for i in range(500)]
    df = spark.createDataFrame(rows, ROWS)
    got = {(r.partition, r.offset): r.stream_time for r in with_stream_time(df, block_size=16).collect()}
    want = {(p, o): max(ts2 for _, ts2, p2, o2 in rows if p2 == p and o2 <= o) for _, ts, p, o in rows}
    assert got == want


def test_kept_table_commits_once_and_compacts(spark, tmp_path):
    root = str(tmp_path / "table")
    schema = "k string, v bigint, gone boolean"
    from pyspark.sql import types as T

    table = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert kept.commit(spark.createDataFrame([("a", 1, False), ("b", 2, False)], schema), root, 0, deleted="gone")
    assert not kept.commit(spark.createDataFrame([("a", 100, False)], schema), root, 0, deleted="gone")
    kept.commit(spark.createDataFrame([("b", 0, True), ("c", 3, False)], schema), root, 1, deleted="gone")
    assert sorted(kept.read_current(spark, root, table, ["k"]).collect()) == [("a", 1), ("c", 3)]
    assert kept.compact(spark, root, table, ["k"], 1)
    kept.commit(spark.createDataFrame([("a", 5, False)], schema), root, 2, deleted="gone")
    assert sorted(kept.read_current(spark, root, table, ["k"]).collect()) == [("a", 5), ("c", 3)]
    assert kept.last_batch(spark, root) == 2


def test_with_next_matches_brute_force(spark):
    from keyedflow.operators.running import with_next

    rnd = random.Random(5)
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b"]), o, at(rnd.randint(0, 999))) for o in rnd.sample(range(2000), 400)]
    df = spark.createDataFrame(rows, "k string, offset bigint, ts timestamp")
    got = {(r.k, r.offset): r.nxt for r in with_next(df, "k", "offset", "ts", "nxt", block_size=32).collect()}
    want = {}
    for k, o, _ in rows:
        later = sorted((o2, t2) for k2, o2, t2 in rows if k2 == k and o2 > o)
        want[(k, o)] = later[0][1] if later else None
    assert got == want


def test_last_before_without_buckets_counts_copies_once(spark):
    ddl = "_k string, _b bigint, _side int, ts timestamp, partition int, offset bigint, _v struct<v:string>"
    t = [at(s) for s in range(6)]
    rows = [("a", None, 0, t[0], 0, 0, ("x",)), ("a", None, 1, t[1], 0, 1, None), ("a", None, 1, t[1], 0, 1, None)]
    rows += [("a", None, 1, t[1], 1, 1, None), ("a", None, 0, t[2], 0, 2, ("y",)), ("a", None, 1, t[3], 0, 3, None)]
    # A key with buckets beside it still gets its last change from an earlier bucket.
    rows += [("b", 1, 0, t[0], 0, 4, ("z",)), ("b", 2, 1, t[4], 0, 5, None), ("b", 2, 1, t[4], 0, 5, None)]
    found = last_before(spark.createDataFrame(rows, ddl), drop_copies=True)
    got = sorted((r.offset, r.partition, r._found.v) for r in found.collect())
    assert got == [(1, 0, "x"), (1, 1, "x"), (3, 0, "y"), (5, 0, "z")]
