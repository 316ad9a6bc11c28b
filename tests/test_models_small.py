"""Boosting, neighbour search and re-sharding on small tables with known answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelstat.plans.resharding import reshard_lines


def test_shards_hold_every_line_once_within_the_target(spark, tmp_path):
    lines = [(i, "é" * (i % 40) + str(i)) for i in range(500)]
    found = reshard_lines(spark.createDataFrame(lines, "line_id long, line string"), str(tmp_path / "out"), target=1000).collect()
    sizes = [len(t.encode()) + 1 for _, t in lines]
    assert sum(r.n_lines for r in found) == 500 and sum(r.n_bytes for r in found) == sum(sizes)
    assert all(0 < r.n_bytes <= 1000 for r in found) and len({r.shard for r in found}) == len(found)
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == sorted(t for _, t in lines)


def _searched(spark, search, points, asked):
    """The share of true neighbours among the ten nearest candidates of the first ``asked`` points."""
    rows = [(i, x.tolist(), float(i)) for i, x in enumerate(points)]
    frame = spark.createDataFrame(rows, "qid long, x array<double>, y double")
    train, query = frame.where(F.col("qid") >= asked).select("x", "y"), frame.where(F.col("qid") < asked).select("qid", "x")
    found = {(r.qid, r.y) for r in search(train, query, 10).collect()}
    distances = np.linalg.norm(points[:asked, None] - points[None, asked:], axis=2)
    nearest = {(q, float(asked + t)) for q, row in enumerate(distances) for t in np.argsort(row)[:10]}
    return len(nearest & found) / len(nearest)
