"""Counting points near each other on a sphere, in crowded places too.

Points lie in a grid of cubes through the sphere, so there are no poles and no date line to
care for. Whole cells are counted at once where they lie within the radius, and crowded
ones on its border are split into cells of half the size. Only what remains is compared point by point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_path

EARTH_RADIUS = 6_371_000.0
#: Two cells are compared point by point if that takes at most this many comparisons.
MAX_COMPARISONS = 4096
#: Rounding of positions is far below this length in metres; cells of this size are not split.
MARGIN = 0.001
_AXES = ("x", "y", "z")


def great_circle(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance in metres of two points given in degrees."""
    half = (F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
            + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cell(edge: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / edge).alias(axis) for axis in _AXES])


def _around(cell: str) -> Column:
    """A cell and those that touch it."""
    steps = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    return F.explode(F.array(*[F.struct(*[(F.col(f"{cell}.{axis}") + by).alias(axis) for axis, by in zip(_AXES, step)])
                               for step in steps]))


def _cells_in_reach(spots: DataFrame, edge: float, reach: float, name: str) -> DataFrame:
    """Each spot once for every cell that may hold something at most ``reach`` away from it; the cell is column ``name``."""
    for axis in _AXES:
        first, last = F.floor((F.col(axis) - reach) / edge), F.floor((F.col(axis) + reach) / edge)
        spots = spots.withColumn(f"_{axis}", F.explode(F.sequence(first, last)))
    return spots.withColumn(name, F.struct(*[F.col(f"_{axis}").alias(axis) for axis in _AXES])).drop(*[f"_{axis}" for axis in _AXES])


def _in_reach(cell: str, edge: float, reach: float) -> Column:
    """Whether some part of a cell is at most ``reach`` away from a row's x, y and z."""
    apart = [F.greatest(F.col(f"{cell}.{axis}") * edge - F.col(axis), F.col(axis) - (F.col(f"{cell}.{axis}") + 1) * edge, F.lit(0.0))
             for axis in _AXES]
    return sum(gap * gap for gap in apart) <= reach ** 2


def _distance(a: str, b: str) -> Column:
    return great_circle(*[F.col(f"{side}.{part}") for side in (a, b) for part in ("lon", "lat")])


def _nearest(seekers: DataFrame, spots: DataFrame, chord: float, radius: float, max_comparisons: int) -> DataFrame:
    """(spot, nearest_m): distance from each seeker, itself one of the spots, to the nearest other spot within the radius.

    Starts with a reach so short that no cell of twice that length is crowded. A spot that finds no other one
    goes on with twice the reach. Few such spots fit into one cell, so crowds are never compared with each other.
    """
    reaches = [chord]
    while reaches[-1] > MARGIN:
        most = spots.groupBy("kind", _cell(2 * reaches[-1])).count().agg(F.max("count")).first()[0] or 0
        if most ** 2 <= max_comparisons:
            break
        reaches.append(reaches[-1] / 2)
    found, left = [], seekers
    for reach in reversed(reaches):
        edge = 2 * reach  # so that a spot reaches two cells in each direction at most
        others = spots.select("kind", _cell(edge).alias("near"), F.struct("lon", "lat").alias("b"), F.col("spot").alias("other"))
        looking = _cells_in_reach(left, edge, reach + MARGIN, "near").select("kind", "near", "spot", F.struct("lon", "lat").alias("a"))
        hits = (looking.join(others, ["kind", "near"]).where("spot <> other")
                .groupBy("spot").agg(F.min(_distance("a", "b")).alias("nearest_m")))
        if reach == chord:
            found.append(hits.where(F.col("nearest_m") <= radius))
        else:
            hits = _stored(hits.where(F.col("nearest_m") <= reach - MARGIN), "nearest-spots")
            found.append(hits)
            left = _stored(left.join(hits, "spot", "left_anti"), "lonely-spots")
    nearest = found[0]
    for more in found[1:]:
        nearest = nearest.unionByName(more)
    return nearest


def _near(spots: DataFrame, chord: float, radius: float, max_comparisons: int) -> DataFrame:
    """(spot, near, nearest_m): points within the radius of each spot, its own included, and the distance to the nearest other spot.

    A spot may have several rows: their sum and their least distance count. Where spots are compared one by one,
    that yields the nearest as well, so only spots in crowded places look for it apart.
    """
    def cells(edge: float) -> DataFrame:
        return spots.groupBy("kind", _cell(edge).alias("cell")).agg(F.count("*").alias("spots"), F.sum("points").alias("points"))

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select("kind", *[F.col(column).alias(f"{column}_{name}") for column in frame.columns if column != "kind"])

    edge, found = chord, []
    now = cells(edge)
    pairs = (side(now, "a").withColumn("cell_b", _around("cell_a")).join(side(now, "b"), ["kind", "cell_b"]))
    while True:
        apart = [F.abs(F.col(f"cell_a.{axis}") - F.col(f"cell_b.{axis}")) for axis in _AXES]
        nearest = edge * F.sqrt(sum(F.pow(F.greatest(steps - 1, F.lit(0)), 2) for steps in apart))
        farthest = edge * F.sqrt(sum(F.pow(steps + 1, 2) for steps in apart))
        within = farthest <= chord - MARGIN
        many = (F.col("spots_a") * F.col("spots_b") > max_comparisons) & (edge > MARGIN)
        pairs = _stored(pairs.where(nearest <= chord + MARGIN).withColumn(
            "step", F.when(within, "count").when(many, "split").otherwise("compare")), "cell-pairs")
        placed = spots.withColumn("cell_a", _cell(edge))
        counted = pairs.where("step = 'count'").groupBy("kind", "cell_a").agg(F.sum("points_b").alias("near"))
        found.append(placed.join(counted, ["kind", "cell_a"]).select("spot", "near", F.lit(None).cast("double").alias("nearest_m")))
        others = spots.select("kind", _cell(edge).alias("cell_b"), F.struct("lon", "lat").alias("b"), F.col("points").alias("near"))
        compared = (pairs.where("step = 'compare'").select("kind", "cell_a", "cell_b")
                    .join(placed.select("kind", "cell_a", "spot", F.struct("lon", "lat").alias("a"), *_AXES), ["kind", "cell_a"])
                    .where(_in_reach("cell_b", edge, chord + MARGIN)).select("kind", "cell_b", "spot", "a")
                    .join(others, ["kind", "cell_b"]).where(_distance("a", "b") <= radius))
        found.append(compared.groupBy("spot").agg(
            F.sum("near").alias("near"), F.min(F.when(F.col("a") != F.col("b"), _distance("a", "b"))).alias("nearest_m")))
        crowded = pairs.where("step = 'split'").select("kind", "cell_a", "cell_b")
        if crowded.isEmpty():
            break
        if edge == chord:
            seekers = placed.join(crowded, ["kind", "cell_a"], "left_semi").select(*spots.columns)
            nearest = _nearest(seekers, spots, chord, radius, max_comparisons)
            found.append(nearest.select("spot", F.lit(0).cast("bigint").alias("near"), "nearest_m"))
        edge /= 2
        parts = cells(edge)
        parent = F.struct(*[F.floor(F.col(f"cell.{axis}") / 2).alias(axis) for axis in _AXES])
        pairs = (crowded.withColumnsRenamed({"cell_a": "parent_a", "cell_b": "parent_b"})
                 .join(side(parts.withColumn("parent", parent), "a"), ["kind", "parent_a"])
                 .join(side(parts.withColumn("parent", parent), "b"), ["kind", "parent_b"]).drop("parent_a", "parent_b"))
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    return counts


def neighbours_within(points: DataFrame, kind: str, lon: str, lat: str, radius: float,
                      max_comparisons: int = MAX_COMPARISONS) -> DataFrame:
    """``points`` with the number of others of the same kind within ``radius`` metres, and the distance to the nearest.

    Adds ``neighbours`` and ``nearest_m``, null if there are none. Distances are great-circle distances on
    a sphere; longitude and latitude are finite degrees, and null kinds have no neighbours. The radius is
    at most a quarter of the way around the sphere.
    """
    if not 0 < radius <= EARTH_RADIUS * math.pi / 2:
        raise ValueError("radius must be positive and at most a quarter of the circumference")
    chord = 2 * EARTH_RADIUS * math.sin(radius / (2 * EARTH_RADIUS))
    points = _stored(points, "points")  # read twice; what they come from may be costly
    place = [F.col(kind).alias("kind"), F.col(lon).cast("double").alias("lon"), F.col(lat).cast("double").alias("lat")]
    flat = EARTH_RADIUS * F.cos(F.radians("lat"))
    spots = _stored(
        points.where(F.col(kind).isNotNull()).groupBy(*place).agg(F.count("*").alias("points"))
        .select("*", F.monotonically_increasing_id().alias("spot"), (flat * F.cos(F.radians("lon"))).alias("x"),
                (flat * F.sin(F.radians("lon"))).alias("y"), (EARTH_RADIUS * F.sin(F.radians("lat"))).alias("z")), "spots")
    near = (_near(spots, chord, radius, max_comparisons).groupBy("spot")
            .agg(F.sum("near").alias("near"), F.min("nearest_m").alias("nearest_m")))
    found = spots.join(near, "spot").select(
        F.struct("kind", "lon", "lat").alias("_place"), F.struct(
            (F.col("near") - 1).alias("neighbours"),
            F.when(F.col("points") > 1, 0.0).otherwise(F.col("nearest_m")).alias("nearest_m")).alias("_found"))
    return (points.withColumn("_place", F.struct(*place)).join(found, "_place", "left")
            .select(*points.columns, F.coalesce("_found.neighbours", F.lit(0)).alias("neighbours"), "_found.nearest_m"))
