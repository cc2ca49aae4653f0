"""Route cells against dense sampling of each ride's straight path."""

import math
import random
from collections import defaultdict

import numpy as np

from eventide.operators import spatial
from eventide.plans import inputs
from tests.conftest import data
from tests.helpers import duck

WEST, NORTH, DLON, DLAT = -74.05, 41.0, 0.0014, 0.00125


def _cell(lon, lat):
    x = min(math.floor((lon - WEST) / DLON), 249)
    y = min(math.floor((NORTH - lat) / DLAT), 399)
    return x, y


def _inside(lon, lat):
    return (not math.isnan(lon) and not math.isnan(lat) and -74.05 <= lon <= -73.7 and 40.5 <= lat <= 41.0)


def test_route_cells_cover_the_segment(spark):
    folder = data("sf0.001")
    got = defaultdict(set)
    for r in spatial.route_cells(inputs.rides(spark, folder)).collect():
        got[r.ride_id].add(r.cell_id)
    firsts = duck(folder).execute("""
        SELECT ride_id, arg_min(start_lon, seq), arg_min(start_lat, seq), arg_min(end_lon, seq), arg_min(end_lat, seq)
        FROM ride_events WHERE is_start GROUP BY ride_id""").fetchall()
    checked = 0
    for ride_id, a, b, c, d in firsts:
        a, b, c, d = (float(v) for v in (a, b, c, d))
        if not (_inside(a, b) and _inside(c, d)):
            assert ride_id not in got
            continue
        (x1, y1), (x2, y2) = _cell(a, b), _cell(c, d)
        cells = got[ride_id]
        assert x1 + 250 * y1 in cells and x2 + 250 * y2 in cells
        # Points strictly inside cells along the centre-to-centre segment.
        steps = 4 * (abs(x2 - x1) + abs(y2 - y1)) + 8
        for i in range(steps + 1):
            f = i / steps
            px, py = x1 + 0.5 + f * (x2 - x1), y1 + 0.5 + f * (y2 - y1)
            if abs(px - round(px)) < 1e-9 or abs(py - round(py)) < 1e-9:
                continue
            assert int(math.floor(px)) + 250 * int(math.floor(py)) in cells
        # Nothing outside the segment's bounding box.
        for cell in cells:
            cx, cy = cell % 250, cell // 250
            assert min(x1, x2) <= cx <= max(x1, x2) and min(y1, y2) <= cy <= max(y1, y2)
        checked += 1
    assert checked > 100


def test_rides_near_without_broadcast_gives_the_same_pairs(spark, monkeypatch):
    folder = data("sf0.001")
    rides, marks = inputs.rides(spark, folder), spark.read.parquet(f"{folder}/landmarks.parquet")
    broadcast = sorted(tuple(r) for r in spatial.rides_near(rides, marks).collect())
    monkeypatch.setattr(spatial, "BROADCAST_POINTS_MAX", 0)
    shuffled = sorted(tuple(r) for r in spatial.rides_near(rides, marks).collect())
    assert broadcast == shuffled and len(broadcast) > 0


def test_rides_near_anywhere_on_earth(spark):
    # Made-up points. The formula's cosine is zero at latitudes 1.5708 and 39.27.
    rng = random.Random(6)
    spots = [(rng.choice((-74.0, 0.0, 179.9)) + rng.uniform(-0.3, 0.3), lat + rng.uniform(-0.02, 0.02))
             for lat in (-0.001, 1.5708, 39.27, 40.7, -63.0) for _ in range(120)]
    spots += [(math.inf, 40.7), (-74.0, -math.inf), (math.nan, 40.7), (None, 40.7)]
    marks = [(i, lon, lat) for i, (lon, lat) in enumerate(spots[::3] + [(math.inf, 40.7)])]
    events = [(i, i, True, lon, lat) for i, (lon, lat) in enumerate(spots)]
    rides = spark.createDataFrame(events, "seq long, ride_id long, is_start boolean, start_lon float, start_lat float").selectExpr(
        "*", "start_lon end_lon", "start_lat end_lat", "timestamp'2024-01-01' start_time", "timestamp'2024-01-01' end_time")
    landmarks = spark.createDataFrame(marks, "point_id long, lon double, lat double")
    expected = set()
    for seq, _, _, lon, lat in events:
        for point, plon, plat in marks:
            if all(v is not None and math.isfinite(v) for v in (lon, lat, plon, plat)):
                lon4, lat4 = np.float32(lon), np.float32(lat)
                across = float(np.float32(plon) - lon4) * math.cos(float(lat4))
                if 110.25 * math.hypot(float(np.float32(plat) - lat4), across) <= 1.0:
                    expected.add((seq, point))
    got = [(r.seq, r.point_id) for r in spatial.rides_near(rides, landmarks).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 300


def test_rides_near_compares_few_points(spark):
    folder = data("sf0.01")
    rides, marks = inputs.rides(spark, folder), inputs.landmarks(spark, folder)
    assert spatial.near_candidates(rides, marks, 1.0).count() < 5 * spatial.rides_near(rides, marks, 1.0).count()
