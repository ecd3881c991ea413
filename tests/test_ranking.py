"""Distributed ranks against plain Python ranking, with one group holding a third of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cinelake.functions.ranking import global_positions, group_positions, top_positions


def _rows(n: int = 3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        group = 0 if i % 3 == 0 else rnd.randint(1, 200)  # group 0 is hot
        order = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        rows.append((i, group, order))
    return rows


def test_group_ranks_match_and_ignore_partitioning(spark):
    rows = _rows()
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is None, r[2] or 0, r[0]))
        want.update({r[0]: k for k, r in enumerate(members, 1)})
    order = [F.col("o").asc_nulls_last(), F.col("i").asc()]
    for parts in (1, 7, 16):
        df = spark.createDataFrame(rows, "i long, g long, o int").repartition(parts)
        got = {r.i: r.position for r in group_positions(df, ["g"], order).collect()}
        assert got == want


def test_global_and_top_ranks(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "i long, g long, o int")
    order = [F.col("o").desc_nulls_first(), F.col("i").asc()]
    ranked = sorted(rows, key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
    want = {r[0]: k for k, r in enumerate(ranked, 1)}
    assert {r.i: r.position for r in global_positions(df, order).collect()} == want
    page = {r.i: r.position for r in top_positions(df, order, 40, 25).collect()}
    assert page == {i: k for i, k in want.items() if 40 < k <= 65}
