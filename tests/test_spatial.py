import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.spatial import EARTH_RADIUS, _cells_in_reach, neighbours_within
from tidewater.plans import restaurants


def metres(a, b):
    half = (math.sin(math.radians(b[1] - a[1]) / 2) ** 2 + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
            * math.sin(math.radians(b[0] - a[0]) / 2) ** 2)
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(min(half, 1.0)))


def brute_force(points, radius):
    found = {}
    for i, (kind, *a) in points.items():
        near = [metres(a, b) for j, (other, *b) in points.items() if i != j and kind == other and metres(a, b) <= radius]
        found[i] = len(near), round(min(near), 6) if near else None
    return found


@pytest.mark.parametrize("max_comparisons", [100, 4096])
def test_neighbours_equal_brute_force(spark, max_comparisons):
    pick = random.Random(3)
    points = []
    for lon, lat in [(0, 0), (180, 10), (-30, 90), (50, -90), (-74, 40.7)]:  # poles and date line among them
        for _ in range(60):
            spread = pick.choice([0.0005, 0.004, 0.02])
            at = max(-90.0, min(90.0, lat + pick.gauss(0, spread)))
            east = pick.uniform(-180, 180) if abs(lat) == 90 else lon + pick.gauss(0, spread)
            points.append((pick.choice("ab"), east - 360 if east > 180 else east, at))
    points += points[:5] + [("a", 180.0, 10.0), ("a", -180.0, 10.0), ("c", 5.0, 5.0)]
    rows = dict(enumerate(points))
    df = spark.createDataFrame([(i, *row) for i, row in rows.items()], "id long, kind string, lon double, lat double")
    got = neighbours_within(df, "kind", "lon", "lat", 500.0, max_comparisons).collect()
    assert {row["id"]: (row["neighbours"], row["nearest_m"] if row["nearest_m"] is None else round(row["nearest_m"], 6))
            for row in got} == brute_force(rows, 500.0)


def test_spots_look_only_into_cells_in_reach(spark):
    pick = random.Random(5)
    spots = spark.createDataFrame([[i, *[pick.uniform(-40, 40) for _ in "xyz"]] for i in range(200)], "spot long, x double, y double, z double")
    reached = {}
    for row in _cells_in_reach(spots, 20.0, 9.0, "cell").collect():
        reached.setdefault(row["spot"], set()).add(tuple(row["cell"]))
    assert max(map(len, reached.values())) <= 8
    for row in spots.collect():
        for _ in range(50):  # places within reach lie in those cells
            place = [row[axis] + pick.uniform(-9, 9) for axis in "xyz"]
            assert tuple(math.floor(value / 20) for value in place) in reached[row["spot"]]


def test_points_are_worked_out_once_and_odd_rows_stay(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def counted(row):
        worked_out.add(1)
        return row

    rows = [(1, "a", 5.0, 5.0), (1, "a", 5.0, 5.0), (2, "a", 5.001, 5.0), (3, None, 5.0, 5.0), (4, None, 5.0, 5.0), (5, "", 5.0, 5.0)]
    schema = "id long, kind string, lon double, lat double"
    points = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schema)
    got = neighbours_within(points, "kind", "lon", "lat", 500.0).select("id", "neighbours", F.round("nearest_m").alias("m")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 0.0), (1, 2, 0.0), (2, 2, 111.0), (3, 0, None), (4, 0, None), (5, 0, None)]
    assert worked_out.value == len(rows)
    assert neighbours_within(spark.createDataFrame([], schema), "kind", "lon", "lat", 500.0).collect() == []


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_restaurant_competition(spark, request, which):
    d = request.getfixturevalue(which)
    current = restaurants.current_collection(spark.read.parquet(f"{d}/restaurants.parquet")).collect()
    points = {row["restaurant_id"]: (row["cuisine"], *row["address"]["coord"]) for row in current
              if row["cuisine"] is not None and row["address"] and len(row["address"]["coord"] or []) == 2
              and all(x is not None and math.isfinite(x) for x in row["address"]["coord"])}
    got = restaurants.restaurant_competition(spark, d).collect()
    assert {row["restaurant_id"]: (row["competitors"], row["nearest_m"] and round(row["nearest_m"], 6)) for row in got} == {
        key: (n, near and round(near, 6)) for key, (n, near) in brute_force(points, 500.0).items()}
    assert len(got) == len(points)
