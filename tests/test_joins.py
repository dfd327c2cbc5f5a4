"""A side is broadcast only below its checked size; above it the join shuffles and gives the same rows."""

from __future__ import annotations

import contextlib
import io

from dockflow.operators.joins import broadcast_if_small


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_when_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 20000).withColumnRenamed("id", "k")
        small = spark.range(0, 50).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_if_small(small, max_rows=100), "k")
        refused = big.join(broadcast_if_small(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(refused)
        assert sorted(r.k for r in hinted.collect()) == sorted(r.k for r in refused.collect()) == list(range(50))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
