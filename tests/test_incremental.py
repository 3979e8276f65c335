"""First sightings of repeated rows."""

from __future__ import annotations

from tenantlens.operators.incremental import first_sighting


def test_first_sighting_picks_earliest_deterministically(spark):
    rows = spark.createDataFrame([("k", 2, "late"), ("k", 1, "b"), ("k", 1, "a"), (None, 5, "n")],
                                 "key string, seen int, v string")
    got = {r.key: (r.seen, r.v) for r in first_sighting(rows, ["key"], ["seen"]).collect()}
    assert got == {"k": (1, "a"), None: (5, "n")}
