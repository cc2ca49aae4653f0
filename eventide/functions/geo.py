"""City box, grid and the trip geometry formulas.

The city box is longitude -74.05 to -73.7 and latitude 40.5 to 41.0; the grid
divides it into 250 columns of 0.0014 degrees (west to east) and 400 rows of
0.00125 degrees (north to south); ``cell = x + 250 * y``.

Distance and heading use the established trip formulas, which pass a
latitude in degrees to a cosine that expects radians. That distortion is kept
on purpose so figures stay comparable with the jobs that already report them:
east-west distances come out long, and headings read 0 = east, clockwise,
only because of the sign the cosine takes in this latitude band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City bounds in degrees: west, east, south, north.
CITY_BOX = {"west": -74.05, "east": -73.7, "south": 40.5, "north": 41.0}
# Grid: columns, rows, cell width (lon degrees), cell height (lat degrees).
GRID = {"cols": 250, "rows": 400, "dlon": 0.0014, "dlat": 0.00125}
# Kilometres per degree used by the distance formula.
KM_PER_DEGREE = 110.25


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_city_box(lon: Column, lat: Column) -> Column:
    """Inclusive box test after widening to double; NaN and null fail."""
    lon_d, lat_d = lon.cast("double"), lat.cast("double")
    return (_finite(lon_d) & _finite(lat_d)
            & lon_d.between(CITY_BOX["west"], CITY_BOX["east"])
            & lat_d.between(CITY_BOX["south"], CITY_BOX["north"]))


def grid_cell(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """(x, y, cell_id) of an in-box point; the east and south edges fall into
    the last column and row."""
    lon_d, lat_d = lon.cast("double"), lat.cast("double")
    x = F.least(F.floor((lon_d - F.lit(CITY_BOX["west"])) / F.lit(GRID["dlon"])),
                F.lit(GRID["cols"] - 1)).cast("int")
    y = F.least(F.floor((F.lit(CITY_BOX["north"]) - lat_d) / F.lit(GRID["dlat"])),
                F.lit(GRID["rows"] - 1)).cast("int")
    return x, y, (x + F.lit(GRID["cols"]) * y).cast("int")


def cell_centre(x: Column, y: Column) -> tuple[Column, Column]:
    lon = F.lit(CITY_BOX["west"]) + (x.cast("double") + 0.5) * F.lit(GRID["dlon"])
    lat = F.lit(CITY_BOX["north"]) - (y.cast("double") + 0.5) * F.lit(GRID["dlat"])
    return lon, lat


def distance_km(ride_lon: Column, ride_lat: Column, point_lon: Column, point_lat: Column) -> Column:
    """``110.25 * sqrt(dlat^2 + (dlon * cos(ride_lat))^2)`` with the differences
    taken in float32 and the latitude's value passed to the cosine as radians."""
    dlat = (point_lat.cast("float") - ride_lat.cast("float")).cast("float")
    dlon = (point_lon.cast("float") - ride_lon.cast("float")).cast("float")
    across = dlon.cast("double") * F.cos(ride_lat.cast("float").cast("double"))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat.cast("double") * dlat.cast("double") + across * across)


def heading_degrees(start_lon: Column, start_lat: Column, end_lon: Column, end_lat: Column) -> Column:
    """``trunc(degrees(atan2(dlat, dlon * cos(start_lat)))) + 179`` with float32
    differences and the latitude's value used as radians; 0 to 359. Null where
    infinite or missing coordinates give no direction."""
    dlat = (end_lat.cast("float") - start_lat.cast("float")).cast("float")
    dlon = (end_lon.cast("float") - start_lon.cast("float")).cast("float")
    across = dlon.cast("double") * F.cos(start_lat.cast("float").cast("double"))
    angle = F.degrees(F.atan2(dlat.cast("double"), across))
    # Truncation toward zero, as an integer cast does.
    return F.when(~F.isnan(angle), angle.cast("int") + F.lit(179)).cast("int")
