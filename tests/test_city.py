"""Maps, presence, sites and the repaired log against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltrace.operators import presence
from celltrace.operators.crowds import merge_crowds
from celltrace.operators.repair import REPAIR_EVENT_LOG_SQL, repair_log
from celltrace.operators.sites import antenna_sites, geometric_medians, middles
from celltrace.plans import city
from celltrace.plans.publishing import MAP_LAYERS_SQL
from celltrace.schemas import EVENT_SCHEMA, LOG_SCHEMA, REGISTRY_SCHEMA
from celltrace.sources.points import View, read_view, write_points
from compare import assert_same_rows
from tables import duck, tables_dir

SQL = {"hourly_tile_population": presence.HOURLY_TILE_POPULATION_SQL, "repair_event_log": REPAIR_EVENT_LOG_SQL}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, name, scale):
    got, expected = getattr(city, name)(spark, tables_dir(scale)), duck(scale).execute(SQL[name])
    assert got.columns == [d[0] for d in expected.description]
    assert_same_rows([tuple(r) for r in got.collect()], expected.fetchall(), got.columns)


def test_a_view_reads_only_files_near_it(spark):
    path = tempfile.mkdtemp(prefix="points-")
    points = spark.range(4000).select(F.expr("(id * 7919) % 4001 / 40d").alias("x"), F.expr("(id * 104729) % 4001 / 40d").alias("y"), "id")
    write_points(points.unionByName(spark.createDataFrame([(30.0, 40.0, -1), (20.0, 30.0, -2)], points.schema)), path, files=32)
    view = View(20, 30, 30, 40)
    found = read_view(spark, path, view)
    expected = points.where("x >= 20 and x < 30 and y >= 30 and y < 40")
    assert sorted(r["id"] for r in found.collect()) == sorted([-2, *[r["id"] for r in expected.collect()]]) and expected.count() > 10
    assert 0 < len(found.inputFiles()) <= 6 < len(spark.read.parquet(f"{path}/points").inputFiles())
    assert read_view(spark, path, View(500, 600, 0, 9)).count() == 0
    empty = tempfile.mkdtemp(prefix="points-")
    write_points(points.limit(0), empty)
    assert read_view(spark, empty, view).count() == 0


def quadtree(points: list[tuple], view: View, most: int, levels: int) -> list[tuple]:
    """Split squares one by one for T = 1, 2, .. until few enough are left."""
    def split(inside, x0, y0, side, level, limit):
        if not inside:
            return []
        if len(inside) <= limit or level == levels:
            return [inside]
        half = side / 2
        out = []
        for right in (False, True):
            for upper in (False, True):
                part = [p for p in inside if (p[0] >= x0 + half) == right and (p[1] >= y0 + half) == upper]
                out += split(part, x0 + half * right, y0 + half * upper, half, level + 1, limit)
        return out

    inside = [p for p in points if view.x0 <= p[0] < view.x1 and view.y0 <= p[1] < view.y1]
    limit = 1
    while len(squares := split(inside, view.x0, view.y0, view.x1 - view.x0, 0, limit)) > most:
        limit += 1
    return [(s[0][2] if len(s) == 1 else None, sum(p[0] for p in s) / len(s), sum(p[1] for p in s) / len(s), len(s)) for s in squares]


@pytest.mark.parametrize("most, levels", [(1, 3), (7, 3), (40, 12), (10_000, 12)])
def test_crowds_equal_a_quadtree_built_step_by_step(spark, most, levels):
    rng = random.Random(most)
    # Made-up points: a crowd, points on borders, repeated points, some outside.
    made = [(rng.gauss(3, 0.2), rng.gauss(5, 0.2)) for _ in range(150)] + [(rng.uniform(-1, 9), rng.uniform(-1, 9)) for _ in range(60)]
    made += [(4.0, 4.0), (2.0, 6.0), (0.0, 0.0), (8.0, 1.0)] + [(1.0, 1.0)] * 20
    rows = [(x, y, None if i % 5 == 0 else f"p{i}") for i, (x, y) in enumerate(made)]
    view = View(0, 8, 0, 8)
    got = merge_crowds(spark.createDataFrame(rows, "x double, y double, label string"), view, most, levels)
    assert_same_rows([tuple(r) for r in got.collect()], quadtree(rows, view, most, levels), got.columns)


def test_map_view_holds_all_phones_of_the_view(spark):
    rows = city.map_view(spark, tables_dir("sf0.1")).collect()
    inside = duck("sf0.1").execute(f"SELECT layer, count(*) FROM ({MAP_LAYERS_SQL}) WHERE x >= 450 AND x < 470 AND y >= 4470 AND y < 4490 GROUP BY layer")
    expected = dict(inside.fetchall())
    assert Counter(r["layer"] for r in rows)["antenna"] == expected["antenna"]
    assert sum(r["phones"] for r in rows) == expected["phone"] > 500 >= sum(r["layer"] == "phone" for r in rows)
    assert city.map_view(spark, tables_dir("sf0.001"), View(0, 1, 0, 1)).count() == 0


def test_absent_phones_are_counted_until_they_detach(spark):
    # Made-up events: phone 1 stays silent for hours, 2 leaves, 3 is handed over in one tick, 4 has an incomplete event only.
    made = [(10, 5, 0, 1, 1.0, 1.0, 11), (30, 5, 0, 2, 1.0, 1.0, 11), (130, 5, 1, 2, 1.0, 1.0, 12), (130, 5, 1, 3, 1.0, 1.0, 12),
            (130, 6, 0, 3, 1.0, 1.0, 13), (310, 5, 2, 9, 1.0, 1.0, 11), (310, 5, 2, 4, None, 1.0, 11)]
    rows = presence.present_phones(spark.createDataFrame(made, EVENT_SCHEMA)).collect()
    assert Counter((r["hour"], r["tile_id"]) for r in rows) == {(0, 11): 2, (2, 11): 1, (2, 13): 1, (5, 11): 2, (5, 13): 1}
    assert presence.present_phones(spark.createDataFrame([], EVENT_SCHEMA)).count() == 0


def test_visitors_of_any_period_come_from_the_summaries(spark):
    log = spark.range(60_000).select((F.col("id") % 300).cast("int").alias("t"), F.expr("id * 7919 % 9973").alias("phone_id"), F.expr("cast(id % 2 as int)").alias("tile_id"))
    summaries = presence.visitor_summaries(log.unionByName(log.limit(100))).cache()
    for first, last in ((0, 0), (1, 3), (0, 9)):
        exact = {r["tile_id"]: r["n"] for r in log.where(F.floor(F.col("t") / 60).between(first, last)).groupBy("tile_id").agg(
            F.count_distinct("phone_id").alias("n")).collect()}
        found = {r["tile_id"]: r["visitors"] for r in presence.visitors(summaries, first, last).collect()}
        assert found.keys() == exact.keys() and all(abs(found[t] / exact[t] - 1) < 0.1 for t in exact)


def test_tile_visitors_are_near_the_exact_numbers(spark):
    found = {r["tile_id"]: r["visitors"] for r in city.tile_visitors(spark, tables_dir("sf0.1")).collect()}
    exact = dict(duck("sf0.1").execute(presence.TILE_VISITORS_EXACT_SQL).fetchall())
    assert found.keys() == exact.keys() and all(abs(found[t] / exact[t] - 1) < 0.1 for t in exact)


def least_mean_distance(points: np.ndarray) -> float:
    """By many plain steps from several starts, and at every position itself."""
    def mean(p):
        return np.hypot(*(points - p).T).mean()

    best = min(mean(p) for p in np.unique(points, axis=0))
    for start in (points.mean(axis=0), np.median(points, axis=0)):
        at = start.astype(float)
        for _ in range(20_000):
            d = np.maximum(np.hypot(*(points - at).T), 1e-12)
            at = (points / d[:, None]).sum(axis=0) / (1 / d).sum()
        best = min(best, mean(at))
    return best


def test_medians_have_the_least_mean_distance(spark):
    rng = np.random.default_rng(2)
    groups = {
        0: rng.normal(size=(50, 2)) * 100 + 4e6, 1: np.array([[3.0, 4.0]] * 5), 2: np.array([[0.0, 0.0], [10.0, 0.0]]),
        3: np.array([[float(i), 2.0 * i] for i in range(9)]), 4: np.array([[0.0, 0.0]] * 5 + [[9.0, 1.0], [8.0, 5.0], [-7.0, 3.0]]),
        5: np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]), 6: np.array([[0.0, 0.0], [100.0, 0.0], [0.0, 100.0], [1e-3, 1e-3]]),
        7: np.r_[rng.normal(size=(40, 2)), rng.normal(size=(40, 2)) + 1e5], 8: np.array([[1.0, 1.0]]),
    }
    rows = [(k, float(x), float(y), 1) for k, points in groups.items() for x, y in points]
    points = spark.createDataFrame(rows, "k int, x double, y double, n int").groupBy("k", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    found = {r["k"]: r for r in geometric_medians(points, "k").collect()}
    assert (found[1]["x"], found[1]["y"], found[1]["mean_distance"]) == (3.0, 4.0, 0.0)
    for k, group in groups.items():
        here = np.hypot(*(group - [found[k]["x"], found[k]["y"]]).T).mean()
        assert found[k]["points"] == len(group) and abs(found[k]["mean_distance"] - here) <= 1e-9 * (1 + here)
        assert here <= least_mean_distance(group) * 1.00001, k


def test_medians_start_from_summaries_of_bounded_size(spark):
    points = spark.range(300_000).selectExpr("1 as k", "double(id) as x", "double(-id) as y", "1L as n")
    start = middles(points, "k")
    row = start.first()
    assert abs(row["x"] - 150_000) < 100 and abs(row["y"] + 150_000) < 100
    plan = start._jdf.queryExecution().executedPlan().toString()
    assert "percentile_approx" in plan and "percentile(" not in plan


def test_sites_count_lines_once_and_take_the_newest_registration(spark):
    # Made-up lines: one loaded twice, one without a position, an antenna that isn't registered.
    lines = [("a", 2, 0, 1, 0, 7, 0.0, 0.0, 1), ("a", 3, 1, 1, 1, 7, 6.0, 8.0, 1), ("a", 4, 1, 1, 2, 7, 0.0, 0.0, 1), ("b", 2, 0, 2, 0, 7, 5.0, 5.0, 1),
             ("a", 3, 1, 1, 1, 7, 6.0, 8.0, 1), ("a", 5, 1, 1, 2, 7, None, 0.0, 1), ("a", 6, 1, None, 2, 7, 0.0, 0.0, 1)]
    registry = spark.createDataFrame([(1, 0, 50.0, 0.0, 0, 1), (1, 9, 3.0, 4.0, 0, 1)], REGISTRY_SCHEMA)
    got = antenna_sites(spark.createDataFrame(lines, LOG_SCHEMA), registry).orderBy("antenna_id").collect()
    assert [tuple(r) for r in got] == [(1, 3, 0.0, 0.0, pytest.approx(10 / 3), 5.0), (2, 1, 5.0, 5.0, 0.0, None)]
    job = city.estimate_antenna_sites(spark, tables_dir("sf0.001"))
    assert job.columns == ["antenna_id", "events", "x", "y", "mean_distance", "site_error"] and job.count() > 0


def test_repair_sets_unusable_lines_aside_and_is_stable(spark):
    grid = {"origin_x": 0.0, "origin_y": 0.0, "tile_dim_x": 100.0, "tile_dim_y": 100.0, "tiles_x": 10, "tiles_y": 10}
    # Made-up lines: a missing antenna, wrong tiles, a position outside the grid, missing values, a copy.
    lines = [("f/Antenna12_MNO_MNO1.csv", 2, 1, None, 0, 7, 150.0, 250.0, 3), ("f/Antenna12_MNO_MNO1.csv", 3, 1, 9, 0, 7, -1.0, 250.0, 3),
             ("f/Antenna12_MNO_MNO1.csv", 4, None, None, 0, None, 1.0, 1.0, 0), ("f/other.csv", 2, 1, None, 0, 7, 1.0, 1.0, 0)]
    good, bad = repair_log(spark.createDataFrame(lines + lines[:3], LOG_SCHEMA), grid)
    assert sorted((r["line_no"], r["antenna_id"], r["tile_id"]) for r in good.collect()) == [(2, 12, 21), (3, 9, None)]
    assert sorted((r["source_file"], r["antenna_id"], r["missing"]) for r in bad.collect()) == [
        ("f/Antenna12_MNO_MNO1.csv", None, ["t", "phone_id"]), ("f/other.csv", None, ["antenna_id"])]
    again, none = repair_log(good, grid)
    assert sorted(again.collect()) == sorted(good.collect()) and none.count() == 0
