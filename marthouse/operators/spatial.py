"""Nearest-place lookup and radius joins without Cartesian products."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marthouse.functions.scalar import EARTH_RADIUS_KM, haversine_km
from marthouse.session import shared_dir

# Half the diagonal of a one-degree cell at the equator, where it is longest, rounded up.
CELL_REACH_KM = 80.0
# Places up to this number are listed whole for each one-degree cell; more are searched for through nested cubes.
LISTED_PLACES = 1000
# Side of the smallest cubes, and how often four of them in a row are joined until one cube holds the globe.
CUBE_KM, CUBE_LEVELS = 12.5, 5
# Points of one grid cell that are compared in one piece.
CELL_BLOCK = 1000


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "lat", lon: str = "lon",
                  place_cols: tuple[str, ...] = ("id", "city", "timezone"), out: str = "place",
                  listed_places: int = LISTED_PLACES) -> DataFrame:
    """Attach the nearest place (smallest great-circle distance, ties to the smaller id).

    ``places`` needs ``lat``, ``lon`` (doubles) and ``place_cols`` whose first
    column is the tiebreak id.  Each cell of a grid that holds points gets a
    short list of the places that could be nearest to some point in it, and
    points are joined to their cell's list.  Up to ``listed_places`` places
    are compared with every cell; more are found by a search through nested
    cubes, which gives the same result.  Points with a NULL coordinate get a
    NULL place, and so do all points when there are no places.  Places
    without coordinates are never nearest.
    """
    places = places.where("lat is not null and lon is not null")
    few = places.limit(listed_places + 1).count() <= listed_places
    cell = [F.floor(lat), F.floor(lon)] if few else _cells(lat, lon, CUBE_KM)
    keys = [f"_cell{i}" for i in range(len(cell))]
    located = points.withColumns(dict(zip(keys, cell)))
    cells = located.select(*keys).dropna().distinct()
    lists = (_lists_by_degree if few else _lists_by_cube)(cells, places, place_cols)
    best = F.array_min(F.transform("_near", lambda p: F.struct(
        haversine_km(F.col(lat), F.col(lon), p["lat"], p["lon"]).alias("distance_km"), *[p[c].alias(c) for c in place_cols])))
    return located.join(lists, keys, "left").withColumn(out, best).select(*points.columns, out)


def _lists_by_degree(cells: DataFrame, places: DataFrame, place_cols: tuple[str, ...]) -> DataFrame:
    """For each one-degree cell, the places no farther from its centre than the nearest one plus twice the cell's reach."""
    place = F.struct(haversine_km(F.col("_cell0") + 0.5, F.col("_cell1") + 0.5, F.col("_lat"), F.col("_lon")).alias("off"),
                     F.col("_lat").alias("lat"), F.col("_lon").alias("lon"), *place_cols)
    listed = places.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *place_cols)
    return (cells.join(F.broadcast(listed)).groupBy("_cell0", "_cell1").agg(F.collect_list(place).alias("_all"))
            .withColumn("_first", F.array_min(F.transform("_all", lambda p: p["off"])))
            .select("_cell0", "_cell1", F.filter("_all", lambda p: p["off"] <= F.col("_first") + 2 * CELL_REACH_KM).alias("_near")))


def _lists_by_cube(cells: DataFrame, places: DataFrame, place_cols: tuple[str, ...]) -> DataFrame:
    """For each smallest cube that holds points, the places that could be nearest to a point in it.

    The search starts with the cube around the globe and goes down level by level.  Each cube of points keeps
    the cubes of places that may hold its nearest place: their centres are no farther than the nearest one plus
    two cube diagonals.  Only the parts of kept cubes are compared at the next level, so the work follows the
    number of occupied cubes near each other and not cells times places.
    """
    spark = cells.sparkSession
    shared_dir(spark)
    # The cubes of points are few next to the points; written once, the levels don't read the points again.
    cells = cells.checkpoint(eager=True)
    axes = range(3)
    x, y, z = _cells("lat", "lon", CUBE_KM)
    placed = places.withColumns({"_q0": x, "_q1": y, "_q2": z})
    cubes = placed.select("_q0", "_q1", "_q2").distinct()

    def level(rows: DataFrame, columns: list[str], up: int, name: str) -> DataFrame:
        """Distinct cubes ``up`` levels above the smallest, with the cube that each is part of."""
        half = 4**CUBE_LEVELS // 2
        here = [F.floor((F.col(c) + half) / 4**up).cast("long").alias(f"{name}{i}") for i, c in enumerate(columns)]
        return rows.select(*here).distinct().withColumns({f"{name}{i}_in": F.floor(F.col(f"{name}{i}") / 4).cast("long") for i in axes})

    pairs = spark.range(1).select(*[F.lit(0).cast("long").alias(f"{n}{i}_in") for n in "pq" for i in axes])
    for up in reversed(range(CUBE_LEVELS)):
        side = CUBE_KM * 4**up
        apart = F.sqrt(sum(F.pow(F.col(f"p{i}") - F.col(f"q{i}"), F.lit(2.0)) for i in axes)) * side
        first = F.min("_apart").over(Window.partitionBy("p0", "p1", "p2"))
        pairs = (pairs.join(level(cells, ["_cell0", "_cell1", "_cell2"], up, "p"), [f"p{i}_in" for i in axes])
                 .join(level(cubes, ["_q0", "_q1", "_q2"], up, "q"), [f"q{i}_in" for i in axes])
                 .select(*[f"{n}{i}" for n in "pq" for i in axes], apart.alias("_apart")).withColumn("_first", first)
                 .where(F.col("_apart") <= F.col("_first") + 2 * math.sqrt(3) * side + 0.001)
                 .select(*[F.col(f"{n}{i}").alias(f"{n}{i}_in") for n in "pq" for i in axes]))

    half = 4**CUBE_LEVELS // 2
    found = pairs.select(*[(F.col(f"p{i}_in") - half).alias(f"_cell{i}") for i in axes],
                         *[(F.col(f"q{i}_in") - half).alias(f"_q{i}") for i in axes]).join(placed, ["_q0", "_q1", "_q2"])
    off = F.sqrt(sum(F.pow((F.col(f"_cell{i}") + 0.5) * CUBE_KM - at, F.lit(2.0)) for i, at in enumerate(_position("lat", "lon"))))
    first = F.min("_off").over(Window.partitionBy("_cell0", "_cell1", "_cell2"))
    near = found.withColumn("_off", off).withColumn("_first", first).where(F.col("_off") <= F.col("_first") + math.sqrt(3) * CUBE_KM + 0.001)
    return near.groupBy("_cell0", "_cell1", "_cell2").agg(F.collect_list(F.struct("lat", "lon", *place_cols)).alias("_near"))


def _position(lat_col: str, lon_col: str) -> list[Column]:
    """Kilometres from the Earth's centre along three axes."""
    phi, lam = F.radians(F.col(lat_col)), F.radians(F.col(lon_col))
    return [F.lit(EARTH_RADIUS_KM) * c for c in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _cells(lat_col: str, lon_col: str, side_km: float) -> list[Column]:
    return [F.floor(c / F.lit(side_km)).cast("bigint") for c in _position(lat_col, lon_col)]


def within_km_pairs(points: DataFrame, radius_km: float, id_col: str = "id", group_col: str | None = None,
                    lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs ``(left, right)`` with ``left < right`` at most ``radius_km`` apart.

    Points are binned into cubic cells over Earth-centred x, y, z with side
    equal to the radius.  A chord is never longer than its arc, so partners
    lie in one of the 27 neighbouring cells; the join is an equi-join on
    ``(group, cell)`` and only near pairs are ever formed.  A crowded cell is
    split into blocks, which spread over the tasks.  No special case is
    needed at the poles or the date line.  With ``group_col`` pairs must
    share a group; a pair found in several groups appears once.
    """
    side = max(radius_km, 1e-6)
    cx, cy, cz = _cells(lat, lon, side)
    base = points.select(*( [group_col] if group_col else []), F.col(id_col).alias("_id"),
                         F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
                         cx.alias("_cx"), cy.alias("_cy"), cz.alias("_cz")) \
        .where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c))
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    left = (base.select("*", F.explode(offsets).alias("_o"))
            .select(*( [group_col] if group_col else []),
                    F.col("_id").alias("_l"), F.col("_lat").alias("_llat"), F.col("_lon").alias("_llon"),
                    (F.col("_cx") + F.col("_o")[0]).alias("_cx"), (F.col("_cy") + F.col("_o")[1]).alias("_cy"),
                    (F.col("_cz") + F.col("_o")[2]).alias("_cz")))
    right = base.select(*( [group_col] if group_col else []), F.col("_id").alias("_r"),
                        F.col("_lat").alias("_rlat"), F.col("_lon").alias("_rlon"), "_cx", "_cy", "_cz")
    keys = ([group_col] if group_col else []) + ["_cx", "_cy", "_cz"]
    blocks = right.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / CELL_BLOCK).alias("_blocks"))
    left = left.join(blocks, keys).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    right = right.join(blocks, keys).withColumn("_block", F.pmod(F.xxhash64("_r"), "_blocks"))
    joined = left.drop("_blocks").join(right.drop("_blocks"), [*keys, "_block"], "inner").where(F.col("_l") < F.col("_r"))
    near = joined.where(haversine_km("_llat", "_llon", "_rlat", "_rlon") <= F.lit(radius_km))
    return near.select(F.col("_l").alias("left"), F.col("_r").alias("right")).distinct()
