"""Spatial jobs over ride events: grid density, routes across the grid,
proximity to landmarks and trip headings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.geo import (
    GRID, KM_PER_DEGREE, cell_centre, distance_km, grid_cell, heading_degrees, in_city_box,
)
from eventide.operators.graph import components
from eventide.operators.joins import first_starts
from eventide.session import checkpoint_root

# Landmark tables up to this many rows are shipped to every task instead of
# shuffling the ride events; the count is checked before each join.
BROADCAST_POINTS_MAX = 30_000


def cleanse_rides(rides: DataFrame) -> DataFrame:
    """Events whose start and end points both lie in the city box."""
    return rides.filter(in_city_box(F.col("start_lon"), F.col("start_lat"))
                        & in_city_box(F.col("end_lon"), F.col("end_lat")))


def event_points(rides: DataFrame) -> DataFrame:
    """Each event's own point: the start for a START, the end for an END."""
    return rides.select(
        "seq", "ride_id", "is_start",
        F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon")).cast("double").alias("lon"),
        F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat")).cast("double").alias("lat"),
        F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time")).alias("event_time"))


def _with_cells(points: DataFrame) -> DataFrame:
    inside = points.filter(in_city_box(F.col("lon"), F.col("lat")))
    x, y, cell = grid_cell(F.col("lon"), F.col("lat"))
    return inside.withColumn("x", x).withColumn("y", y).withColumn("cell_id", cell)


def grid_density(rides: DataFrame) -> DataFrame:
    cells = _with_cells(event_points(rides)).groupBy("cell_id", "x", "y").agg(F.count(F.lit(1)).alias("events"))
    lon, lat = cell_centre(F.col("x"), F.col("y"))
    return cells.select("cell_id", lon.alias("centre_lon"), lat.alias("centre_lat"), "events")


def grid_density_hourly(rides: DataFrame) -> DataFrame:
    cells = _with_cells(event_points(rides)).filter(F.col("event_time").isNotNull())
    return (cells.groupBy("cell_id", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(F.when(F.col("is_start"), 1)).alias("starts"),
                 F.count(F.when(~F.col("is_start"), 1)).alias("ends")))


def busiest_cell_per_hour(hourly: DataFrame) -> DataFrame:
    """Per hour, the cell with the most START points, ties to the lowest cell."""
    best = F.max(F.struct(F.col("starts").alias("n"), (-F.col("cell_id")).alias("nc")))
    return (hourly.filter(F.col("starts") > 0).groupBy("hour_start").agg(best.alias("b"))
            .select("hour_start", (-F.col("b.nc")).cast("int").alias("cell_id"), F.col("b.n").alias("starts")))


def pickup_hotspots(rides: DataFrame) -> DataFrame:
    """Areas of neighbouring cells, diagonals included, that each have more
    pickups than the average cell with any. A pickup is the start point of a
    ride's lowest-seq START."""
    checkpoint_root(rides.sparkSession)
    starts = first_starts(rides, ("start_lon", "start_lat")).select(
        F.col("start_lon").alias("lon"), F.col("start_lat").alias("lat"))
    cells = _with_cells(starts).groupBy("cell_id", "x", "y").agg(F.count(F.lit(1)).alias("pickups"))
    busy = (cells.withColumn("mean", F.avg("pickups").over(Window.partitionBy()))  # at most one row per grid cell
            .filter(F.col("pickups") > F.col("mean")).select("cell_id", "x", "y", "pickups").checkpoint())
    # Links are followed both ways, so half of the surrounding cells will do.
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx, dy in ((0, 0), (1, 0), (-1, 1), (0, 1), (1, 1))])
    around = busy.select("cell_id", "x", "y", F.explode(steps).alias("s")).select(
        "cell_id", (F.col("x") + F.col("s.dx")).alias("x"), (F.col("y") + F.col("s.dy")).alias("y"))
    links = around.join(busy.select(F.col("cell_id").alias("next_id"), "x", "y"), ["x", "y"])
    areas = components(links, "cell_id", "next_id")
    top = F.max(F.struct("pickups", (-F.col("cell_id")).alias("minus_cell")))["minus_cell"]
    return (busy.join(areas, busy["cell_id"] == areas["node"]).groupBy(F.col("root").alias("hotspot_id"))
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("pickups").alias("pickups"), (-top).alias("top_cell")))


def route_cells(rides: DataFrame) -> DataFrame:
    """(ride_id, cell_id) for every cell that the straight segment between the
    centres of a ride's start and end cells passes through, both ends included.

    Rides are taken from their first START, with both points in the box.
    Column by column, the rows covered are those between the segment's
    heights at the column's two edges (clipped to the segment), in exact
    integer arithmetic on doubled coordinates."""
    starts = first_starts(rides, ("start_lon", "start_lat", "end_lon", "end_lat"))
    ok = starts.filter(in_city_box(F.col("start_lon"), F.col("start_lat"))
                       & in_city_box(F.col("end_lon"), F.col("end_lat")))
    x1, y1, _ = grid_cell(F.col("start_lon"), F.col("start_lat"))
    x2, y2, _ = grid_cell(F.col("end_lon"), F.col("end_lat"))
    pts = ok.select("ride_id", x1.alias("ax"), y1.alias("ay"), x2.alias("bx"), y2.alias("by"))
    # Orient west to east.
    swap = F.col("ax") > F.col("bx")
    pts = pts.select(
        "ride_id",
        F.when(swap, F.col("bx")).otherwise(F.col("ax")).alias("x1"),
        F.when(swap, F.col("by")).otherwise(F.col("ay")).alias("y1"),
        F.when(swap, F.col("ax")).otherwise(F.col("bx")).alias("x2"),
        F.when(swap, F.col("ay")).otherwise(F.col("by")).alias("y2"))
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    # One row per grid column the segment spans, then one per covered row.
    cols = pts.select("ride_id", "x1", "y1", "x2", "y2",
                      F.explode(F.sequence(F.col("x1"), F.col("x2"))).alias("x"))
    x = F.col("x")

    def row_at(xd):
        # Row index at doubled x position xd on the doubled-coordinate segment.
        num = (2 * F.col("y1") + 1) * dx + (xd - 2 * F.col("x1") - 1) * dy
        return F.floor(num / (2 * dx)).cast("int")

    left = F.greatest(2 * x, 2 * F.col("x1") + 1)
    right = F.least(2 * x + 2, 2 * F.col("x2") + 1)
    last_row = F.lit(GRID["rows"] - 1)
    lo = F.when(dx == 0, F.least("y1", "y2")).otherwise(F.least(row_at(left), row_at(right), last_row))
    hi = F.when(dx == 0, F.greatest("y1", "y2")).otherwise(
        F.least(F.greatest(row_at(left), row_at(right)), last_row))
    spans = cols.select("ride_id", "x", lo.alias("lo"), hi.alias("hi"))
    rows = spans.select("ride_id", "x", F.explode(F.sequence("lo", "hi")).alias("y"))
    return rows.select("ride_id", (F.col("x") + F.lit(GRID["cols"]) * F.col("y")).cast("int").alias("cell_id"))


def route_coverage(rides: DataFrame) -> DataFrame:
    return route_cells(rides).groupBy("cell_id").agg(F.count(F.lit(1)).alias("rides"))


def _column(lon, band, height: float):
    """Column of a point in a latitude band. An event of the band is at most
    one column away from the landmarks it matches. The formula's cosine gives
    the width; a band in which it reaches zero has a single column."""
    low, high = F.cos(band * F.lit(height)), F.cos((band + 1) * F.lit(height))
    least = F.when((low * high > 0) & F.lit(height < 1), F.least(F.abs(low), F.abs(high))).otherwise(0.0)
    return F.floor(lon * least / F.lit(height))


def near_candidates(rides: DataFrame, landmarks: DataFrame, km: float) -> DataFrame:
    """Events beside the landmarks of their own and the surrounding cells.

    A match needs ``110.25 * |dlat| <= km``, which sets the height of the latitude
    bands, and the same for the east-west term, which sets the columns of each band.
    Landmarks are copied to the nine cells that matching events can lie in. They
    are broadcast only after their number is checked."""
    height = km / KM_PER_DEGREE * (1 + 1e-6)  # more than float32 differences can round away
    finite = lambda *names: reduce(and_, (F.abs(F.col(c)) < float("inf") for c in names))
    single = lambda c: F.col(c).cast("float").cast("double")
    points = event_points(rides).filter(finite("lon", "lat")).withColumn("band", F.floor(single("lat") / height))
    points = points.withColumn("column", _column(single("lon"), F.col("band"), height))
    marks = landmarks.select("point_id", single("lon").alias("plon"), single("lat").alias("plat")).filter(finite("plon", "plat"))
    few = marks.count() <= BROADCAST_POINTS_MAX
    around = lambda c: F.explode(F.sequence(c - 1, c + 1))
    marks = marks.withColumn("band", around(F.floor(F.col("plat") / height)))
    marks = marks.withColumn("column", around(_column(F.col("plon"), F.col("band"), height)))
    return points.join(F.broadcast(marks) if few else marks, ["band", "column"])


def rides_near(rides: DataFrame, landmarks: DataFrame, km: float = 1.0) -> DataFrame:
    """(event, landmark) pairs within ``km`` by the legacy distance formula. Points
    that are missing or not finite match nothing."""
    distance = distance_km(F.col("lon"), F.col("lat"), F.col("plon"), F.col("plat"))
    return (near_candidates(rides, landmarks, km).withColumn("distance_km", distance).filter(F.col("distance_km") <= km)
            .select("seq", "ride_id", "is_start", "point_id", "distance_km"))


def trip_headings(rides: DataFrame) -> DataFrame:
    starts = first_starts(rides, ("start_lon", "start_lat", "end_lon", "end_lat"))
    finite = F.lit(True)
    for c in ("start_lon", "start_lat", "end_lon", "end_lat"):
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c)
    h = heading_degrees(F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    # Infinite coordinates may have no direction.
    headed = starts.filter(finite).select(h.alias("heading")).filter("heading IS NOT NULL")
    return headed.groupBy("heading").agg(F.count(F.lit(1)).alias("rides"))
