"""Operators on small hand-built frames: latest-per-key, type-2 versions, chunked windows, candles."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from tidemark.operators.latest import earliest_by, latest_by
from tidemark.operators.scd2 import scd2_versions
from tidemark.operators.sequence import (last_non_null, next_values, previous_values, running_max_with_carry,
                                         running_sum_with_carry)

T0 = dt.datetime(2024, 12, 1, 0, 0, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_latest_by_nulls_rank_lowest_and_ties_are_deterministic(spark):
    df = spark.createDataFrame([("a", 1, None, "x"), ("a", 1, 5, "y"), ("a", 0, 9, "z"), ("b", None, None, "w")],
                               "k string, t int, v int, p string")
    got = {r.k: (r.t, r.v, r.p) for r in latest_by(df, ["k"], ["t", "v"]).collect()}
    assert got == {"a": (1, 5, "y"), "b": (None, None, "w")}
    first = {r.k: r.p for r in earliest_by(df, ["k"], ["t", "v"]).collect()}
    assert first["a"] == "z"


def test_scd2_versions_close_on_delete_and_reopen(spark):
    rows = [("p1", ts(0), "A", False), ("p1", ts(1), "A", False), ("p1", ts(2), "B", False),
            ("p1", ts(3), None, True), ("p1", ts(4), "B", False), ("p2", ts(0), None, False),
            ("p2", ts(5), None, False)]
    df = spark.createDataFrame(rows, "k string, at timestamp, s string, d boolean")
    v = scd2_versions(df, "k", "at", ["s"], "d").orderBy("k", "valid_from").collect()
    got = [(r.k, r.s, r.valid_from, r.valid_to, r.is_current) for r in v]
    end = dt.datetime(2999, 12, 31, 23, 59, 59)
    assert got == [("p1", "A", ts(0), ts(2), False), ("p1", "B", ts(2), ts(3), False),
                   ("p1", "B", ts(4), end, True), ("p2", None, ts(0), end, True)]


def _plain_prev(df):
    w = Window.partitionBy("k").orderBy("o")
    return {(r.k, r.o): r.p for r in df.select("k", "o", F.lag("v").over(w).alias("p")).collect()}


def test_previous_values_match_a_plain_window_across_chunks(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), i, rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = previous_values(df, ["k"], ["o"], ["v"], F.floor(F.col("o") / 17))
    assert {(r.k, r.o): r.prev_v for r in got.collect()} == _plain_prev(df)


def test_running_aggregates_with_carry_match_plain_windows(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("xy"), i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    chunk = F.floor(F.col("o") / 11)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.o): (r.m, r.s) for r in df.select("k", "o", F.max("v").over(w).alias("m"),
                                                       F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s")).collect()}
    m = running_max_with_carry(df, ["k"], ["o"], "v", chunk, "m")
    s = running_sum_with_carry(df.withColumn("v0", F.coalesce("v", F.lit(0))), ["k"], ["o"], "v0", chunk, "s")
    got_m = {(r.k, r.o): r.m for r in m.collect()}
    got_s = {(r.k, r.o): r.s for r in s.collect()}
    assert {k: (got_m[k], got_s[k]) for k in want} == want


def test_next_values_and_forward_fill_match_plain_windows(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice("ab"), i, rnd.choice([None, rnd.randint(0, 9)]), rnd.choice([None, "x", "y"]))
            for i in range(350)]
    rows += [("a", None, 5, "z")]  # a row whose order value is null sorts first
    df = spark.createDataFrame(rows, "k string, o int, v int, t string")
    chunk = F.floor(F.col("o") / 13)
    w = Window.partitionBy("k").orderBy("o")
    wf = w.rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.o): tuple(r[1:]) for r in df.select(
        "k", F.lead("o").over(w).alias("n"), F.last("v", ignorenulls=True).over(wf).alias("fv"),
        F.last("t", ignorenulls=True).over(wf).alias("ft"), "o").collect()}
    want = {k: v[:3] for k, v in want.items()}
    n = {(r.k, r.o): r.next_o for r in next_values(df, ["k"], ["o"], ["o"], chunk).collect()}
    f = {(r.k, r.o): (r.v, r.t) for r in last_non_null(df, ["k"], ["o"], ["v", "t"], chunk).collect()}
    assert {k: (n[k], *f[k]) for k in want} == want


def test_version_lookup_matches_a_range_join(spark):
    from tidemark.operators.temporal import version_lookup
    rng = random.Random(7)
    far = dt.datetime(9999, 12, 31)
    dims = []
    for k in (1, 2, 3):
        start = 0
        for v in range(rng.randint(1, 5)):
            end = start + rng.randint(30, 300)
            last = v == 4 or rng.random() < 0.3
            dims.append((k, ts(start), far if last else ts(end), f"k{k}v{v}"))
            if last:
                break
            start = end + rng.choice([0, 0, 20])  # some versions leave a gap
    # hot key 1, a key with no versions, null key, null time, exact boundaries
    facts = [(i, 1, ts(rng.randint(-20, 2000))) for i in range(300)]
    facts += [(1000, 4, ts(10)), (1001, None, ts(10)), (1002, 2, None)]
    facts += [(2000 + i, d[0], d[1]) for i, d in enumerate(dims)]
    facts += [(3000 + i, d[0], d[2]) for i, d in enumerate(dims) if d[2] != far]
    fact = spark.createDataFrame(facts, "id int, k int, t timestamp")
    dim = spark.createDataFrame(dims, "k int, valid_from timestamp, valid_to timestamp, name string")
    got = version_lookup(fact, dim, "k", "k", "t", [("name", "dim_name")])
    want = fact.join(dim, (fact.k == dim.k) & (dim.valid_from <= fact.t) & (fact.t < dim.valid_to),
                     "left").select(fact.id, fact.k, fact.t, dim.name.alias("dim_name"))
    assert got.columns == ["id", "k", "t", "dim_name"]
    assert sorted(got.collect()) == sorted(want.collect())
