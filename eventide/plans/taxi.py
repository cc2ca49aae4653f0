"""Taxi jobs over ride events and fares: ingest and export, cleansing, the
ride-fare joins, tips per hour, long-ride alerts, ride tables and spatial
reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import fares as fare_ops, joins, pooling, rides as ride_ops, sequences, spatial, windows
from eventide.plans import inputs
from eventide.sources import ingest, publish

LONG_RIDE_AS_OF = "2024-03-07 12:00:00"
FARE_CHECK_FROM = "2024-03-09 00:00:00"


# ------------------------------------------------------------ ingest / export

def ride_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_ride_events(inputs.rides(spark, folder)).valid


def ride_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_ride_events(inputs.rides(spark, folder)).rejects


def fare_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_fares(inputs.fares(spark, folder)).valid


def fare_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_fares(inputs.fares(spark, folder)).rejects


def ride_text_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish.ride_lines(inputs.rides(spark, folder))


def fare_text_export(spark: SparkSession, folder: str) -> DataFrame:
    return publish.fare_lines(inputs.fares(spark, folder))


# ------------------------------------------------------------ cleansing, joins

def ride_cleansing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose start and end points both lie in the city box."""
    return ingest.distinct_by_seq(spatial.cleanse_rides(inputs.rides(spark, folder)))


def _starts(spark, folder):
    return inputs.starts_only(inputs.distinct_rides(spark, folder))


def rides_with_fares(spark: SparkSession, folder: str) -> DataFrame:
    return joins.rides_with_fares(_starts(spark, folder), inputs.distinct_fares(spark, folder))


def rides_and_fares_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.pair_once(_starts(spark, folder), inputs.distinct_fares(spark, folder))


def unmatched_rides_and_fares(spark: SparkSession, folder: str) -> DataFrame:
    return joins.unmatched(_starts(spark, folder), inputs.distinct_fares(spark, folder))


# ------------------------------------------------------------ tips

def hourly_driver_tips(spark: SparkSession, folder: str) -> DataFrame:
    return windows.hourly_driver_tips(inputs.distinct_fares(spark, folder))


def hourly_tips_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.top_driver(hourly_driver_tips(spark, folder))


def running_top_driver(spark: SparkSession, folder: str) -> DataFrame:
    return windows.running_top_driver(hourly_driver_tips(spark, folder))


def city_hourly_top_driver(spark: SparkSession, folder: str) -> DataFrame:
    return ride_ops.city_hourly_top_driver(inputs.rides(spark, folder), inputs.fares(spark, folder))


# ------------------------------------------------------------ long rides

def long_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return joins.long_ride_alerts(inputs.rides(spark, folder)).drop("deadline")


def long_rides_as_of(spark: SparkSession, folder: str, as_of: str = LONG_RIDE_AS_OF) -> DataFrame:
    return joins.long_ride_alerts(inputs.rides(spark, folder), as_of=F.lit(as_of).cast("timestamp"))


def orphan_ride_ends(spark: SparkSession, folder: str) -> DataFrame:
    return joins.orphan_ends(inputs.distinct_rides(spark, folder))


def ride_durations(spark: SparkSession, folder: str) -> DataFrame:
    return joins.ride_durations(inputs.rides(spark, folder))


def fare_check(spark: SparkSession, folder: str, since: str = FARE_CHECK_FROM) -> DataFrame:
    """How far each fare since a day is from what rides of that length cost before."""
    fares = joins.latest_fares(inputs.distinct_fares(spark, folder))
    rides = fare_ops.metered_rides(ride_durations(spark, folder), fares)
    return fare_ops.fare_gaps(rides, F.lit(since).cast("timestamp"))


def driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Work shifts of each driver with time on duty, busy time and takings."""
    fares = inputs.distinct_fares(spark, folder).select("ride_id", "seq", "total_fare")
    return ride_ops.driver_shifts(ride_durations(spark, folder), joins.latest_fares(fares))


def shared_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that could have shared a taxi, matched in pairs: how many trips pooling saves."""
    return pooling.shared_rides(inputs.rides(spark, folder))


def rides_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    return ride_ops.rides_in_progress(ride_durations(spark, folder))


def driver_long_ride_share(spark: SparkSession, folder: str) -> DataFrame:
    return ride_ops.driver_long_ride_share(inputs.rides(spark, folder))


# ------------------------------------------------------------ ride tables

def ride_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    state = ride_ops.ride_status_state(inputs.rides(spark, folder))
    return ride_ops.ride_status_table(state)


def latest_fare_per_ride(spark: SparkSession, folder: str) -> DataFrame:
    return joins.latest_fares(inputs.fares(spark, folder))


def ride_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.ride_timeline(inputs.distinct_rides(spark, folder))


def driver_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ride_ops.driver_daily_summary(inputs.rides(spark, folder), inputs.fares(spark, folder))


def fare_ride_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return ride_ops.fare_ride_mismatches(inputs.rides(spark, folder), inputs.distinct_fares(spark, folder))


# ------------------------------------------------------------ spatial

def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.grid_density(inputs.distinct_rides(spark, folder))


def grid_density_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.grid_density_hourly(inputs.distinct_rides(spark, folder))


def busiest_cell_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.busiest_cell_per_hour(grid_density_hourly(spark, folder))


def route_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.route_coverage(inputs.rides(spark, folder))


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.pickup_hotspots(inputs.rides(spark, folder))


def rides_near(spark: SparkSession, folder: str, km: float = 1.0) -> DataFrame:
    return spatial.rides_near(inputs.distinct_rides(spark, folder), inputs.landmarks(spark, folder), km)


def trip_headings(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.trip_headings(inputs.rides(spark, folder))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the stored tables that state what the jobs above return.

_FIRST_STARTS_SQL = """
first_start AS (
  SELECT ride_id, min({'seq': seq, 'start_time': start_time, 'driver_id': driver_id, 'taxi_id': taxi_id,
                       'passenger_cnt': passenger_cnt, 'start_lon': start_lon, 'start_lat': start_lat,
                       'end_lon': end_lon, 'end_lat': end_lat}) AS s
  FROM ride_events WHERE is_start GROUP BY ride_id
)"""

_LATEST_FARE_SQL = """
latest_fare AS (
  SELECT * FROM ride_fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1
)"""

_BOX = "BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE"
_BOX_LAT = "BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE"

CLEANSED_RIDES_SQL = f"""
SELECT DISTINCT ON (seq) * FROM ride_events
WHERE start_lon::DOUBLE {_BOX} AND start_lat::DOUBLE {_BOX_LAT}
  AND end_lon::DOUBLE {_BOX} AND end_lat::DOUBLE {_BOX_LAT}
"""

RIDES_WITH_FARES_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM ride_events WHERE is_start),
     f AS (SELECT DISTINCT ON (seq) * FROM ride_fares)
SELECT s.ride_id, s.seq AS ride_seq, f.seq AS fare_seq, s.driver_id, s.start_time, f.tip, f.total_fare
FROM s JOIN f USING (ride_id)
"""

HOURLY_DRIVER_TIPS_SQL = """
WITH f AS (SELECT DISTINCT ON (seq) * FROM ride_fares)
SELECT date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, driver_id, sum(tip::DOUBLE) AS tip_sum
FROM f GROUP BY ALL
"""

HOURLY_TOP_DRIVER_SQL = "WITH t AS (" + HOURLY_DRIVER_TIPS_SQL + """)
SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY tip_sum DESC, driver_id) = 1
"""

RUNNING_TOP_DRIVER_SQL = "WITH t AS (" + HOURLY_DRIVER_TIPS_SQL + """),
r AS (SELECT window_end, driver_id,
             max({'s': tip_sum, 'nd': -driver_id}) OVER (PARTITION BY window_end ORDER BY driver_id
                                                         ROWS UNBOUNDED PRECEDING) AS lead
      FROM t)
SELECT window_end, driver_id, -lead.nd AS leader_driver_id, lead.s AS leader_tip_sum FROM r
"""

CITY_HOURLY_TOP_DRIVER_SQL = "WITH " + _FIRST_STARTS_SQL + "," + _LATEST_FARE_SQL + f""",
city AS (
  SELECT ride_id, s.driver_id AS driver_id, s.start_time AS start_time FROM first_start
  WHERE s.start_lon::DOUBLE {_BOX} AND s.start_lat::DOUBLE {_BOX_LAT}
    AND s.end_lon::DOUBLE {_BOX} AND s.end_lat::DOUBLE {_BOX_LAT}
), t AS (
  SELECT date_trunc('hour', c.start_time) + INTERVAL 1 HOUR AS window_end, c.driver_id, sum(f.tip::DOUBLE) AS tip_sum
  FROM city c JOIN latest_fare f USING (ride_id) GROUP BY ALL
)
SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY tip_sum DESC, driver_id) = 1
"""

_LONG_RIDES_SQL = "WITH " + _FIRST_STARTS_SQL + """,
ends AS (SELECT ride_id, min(end_time) AS first_end FROM ride_events
         WHERE NOT is_start AND end_time IS NOT NULL GROUP BY ride_id),
alerts AS (
  SELECT f.ride_id, s.start_time AS start_time, s.driver_id AS driver_id, s.taxi_id AS taxi_id, s.seq AS seq,
         s.start_time + INTERVAL 2 HOUR AS deadline
  FROM first_start f LEFT JOIN ends e USING (ride_id)
  WHERE e.first_end IS NULL OR e.first_end > s.start_time + INTERVAL 2 HOUR
)
"""

LONG_RIDES_SQL = _LONG_RIDES_SQL + "SELECT ride_id, start_time, driver_id, taxi_id, seq FROM alerts"

LONG_RIDES_AS_OF_SQL = _LONG_RIDES_SQL + (
    "SELECT * FROM alerts WHERE deadline <= TIMESTAMPTZ '" + LONG_RIDE_AS_OF + "+00'")

ORPHAN_ENDS_SQL = """
SELECT DISTINCT ON (seq) ride_id, seq, start_time, end_time, driver_id FROM ride_events e
WHERE NOT is_start AND NOT EXISTS (SELECT 1 FROM ride_events s WHERE s.is_start AND s.ride_id = e.ride_id)
"""

RIDE_DURATIONS_SQL = "WITH " + _FIRST_STARTS_SQL + """,
first_end AS (SELECT ride_id, min({'seq': seq, 'end_time': end_time}) AS e FROM ride_events
              WHERE NOT is_start GROUP BY ride_id)
SELECT ride_id, s.driver_id AS driver_id, s.start_time AS start_time, e.end_time AS end_time,
       (epoch_us(e.end_time) - epoch_us(s.start_time)) // 1000 AS duration_ms, s.passenger_cnt AS passenger_cnt
FROM first_start JOIN first_end USING (ride_id)
"""

DRIVER_SHIFTS_SQL = "WITH " + _FIRST_STARTS_SQL + """,
first_end AS (SELECT ride_id, min({'seq': seq, 'end_time': end_time}) AS e FROM ride_events
              WHERE NOT is_start GROUP BY ride_id),
fare AS (SELECT ride_id, arg_max(total_fare, seq)::DOUBLE AS fare FROM ride_fares GROUP BY ride_id),
driven AS (
  SELECT ride_id, s.driver_id AS driver_id, s.start_time AS a, e.end_time AS b,
         max(e.end_time) OVER (PARTITION BY s.driver_id ORDER BY s.start_time, ride_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_at
  FROM first_start JOIN first_end USING (ride_id) WHERE e.end_time > s.start_time),
numbered AS (
  SELECT *, sum(CASE WHEN free_at IS NULL OR a >= free_at + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY driver_id ORDER BY a, ride_id ROWS UNBOUNDED PRECEDING) AS shift
  FROM driven)
SELECT driver_id, min(a) AS shift_start, max(b) AS shift_end, count(*) AS rides,
       sum(greatest(epoch_ms(b) - epoch_ms(greatest(a, free_at)), 0))::BIGINT AS busy_ms,
       sum(CASE WHEN isfinite(fare) THEN fare ELSE 0 END) AS takings
FROM numbered LEFT JOIN fare USING (ride_id) GROUP BY driver_id, shift
"""

LONG_RIDE_SHARE_SQL = _LONG_RIDES_SQL + """
SELECT s.driver_id AS driver_id, count(*) AS rides, count(a.ride_id) AS long_rides,
       count(a.ride_id)::DOUBLE / count(*) AS share
FROM first_start f LEFT JOIN alerts a USING (ride_id) GROUP BY 1
"""

RIDE_STATUS_SQL = """
SELECT ride_id,
       CASE WHEN bool_or(NOT is_start) THEN 'ended' ELSE 'started' END AS status,
       min({'seq': seq, 'v': start_time}).v AS start_time,
       min(CASE WHEN NOT is_start THEN {'seq': seq, 'v': end_time} END).v AS end_time,
       min({'seq': seq, 'v': driver_id}).v AS driver_id,
       min({'seq': seq, 'v': taxi_id}).v AS taxi_id,
       max(seq) AS last_seq
FROM ride_events GROUP BY ride_id
"""

LATEST_FARE_SQL = "WITH " + _LATEST_FARE_SQL + " SELECT * FROM latest_fare"

RIDE_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ride_id, is_start,
                  CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM ride_events)
SELECT seq, ride_id, is_start, event_time,
       row_number() OVER (ORDER BY event_time ASC NULLS LAST, is_start DESC, seq) AS rank
FROM r
"""

DRIVER_DAILY_SUMMARY_SQL = "WITH " + _FIRST_STARTS_SQL + "," + _LATEST_FARE_SQL + """
SELECT s.driver_id AS driver_id, CAST(s.start_time AS DATE) AS day, count(*) AS rides,
       count(f.ride_id) AS paid_rides, coalesce(sum(f.tip::DOUBLE), 0) AS tips,
       coalesce(sum(f.total_fare::DOUBLE), 0) AS fares
FROM first_start LEFT JOIN latest_fare f USING (ride_id) GROUP BY ALL
"""

FARE_MISMATCHES_SQL = "WITH " + _FIRST_STARTS_SQL + """,
f AS (SELECT DISTINCT ON (seq) * FROM ride_fares),
cmp AS (
  SELECT f.ride_id, f.seq,
         list_filter([CASE WHEN f.driver_id IS DISTINCT FROM s.driver_id THEN 'driver_id' END,
                      CASE WHEN f.start_time IS DISTINCT FROM s.start_time THEN 'start_time' END,
                      CASE WHEN f.taxi_id IS DISTINCT FROM s.taxi_id THEN 'taxi_id' END], lambda x: x IS NOT NULL) AS fields
  FROM f JOIN first_start USING (ride_id)
)
SELECT * FROM cmp WHERE len(fields) > 0
"""

_CELLS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM ride_events),
p AS (SELECT is_start,
             (CASE WHEN is_start THEN start_lon ELSE end_lon END)::DOUBLE AS lon,
             (CASE WHEN is_start THEN start_lat ELSE end_lat END)::DOUBLE AS lat,
             CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
      FROM r),
c AS (SELECT is_start, event_time,
             least(floor((lon - (-74.05::DOUBLE)) / 0.0014::DOUBLE), 249)::INT AS x,
             least(floor((41.0::DOUBLE - lat) / 0.00125::DOUBLE), 399)::INT AS y
      FROM p WHERE lon {_BOX} AND lat {_BOX_LAT} AND NOT isnan(lon) AND NOT isnan(lat))
"""

GRID_DENSITY_SQL = _CELLS_SQL + """
SELECT x + 250 * y AS cell_id, -74.05::DOUBLE + (x + 0.5::DOUBLE) * 0.0014::DOUBLE AS centre_lon,
       41.0::DOUBLE - (y + 0.5::DOUBLE) * 0.00125::DOUBLE AS centre_lat, count(*) AS events
FROM c GROUP BY x, y
"""

GRID_DENSITY_HOURLY_SQL = _CELLS_SQL + """
SELECT x + 250 * y AS cell_id, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE is_start) AS starts, count(*) FILTER (WHERE NOT is_start) AS ends
FROM c WHERE event_time IS NOT NULL GROUP BY ALL
"""

BUSIEST_CELL_SQL = "WITH h AS (" + GRID_DENSITY_HOURLY_SQL + """)
SELECT hour_start, cell_id, starts FROM h WHERE starts > 0
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY starts DESC, cell_id) = 1
"""

RIDES_NEAR_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM ride_events),
p AS (SELECT seq, ride_id, is_start,
             CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
             CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM r),
d AS (SELECT seq, ride_id, is_start, point_id,
             110.25::DOUBLE * sqrt(((l.lat::FLOAT - p.lat)::DOUBLE) ** 2
                                   + ((l.lon::FLOAT - p.lon)::DOUBLE * cos(p.lat::DOUBLE)) ** 2) AS distance_km
      FROM p CROSS JOIN landmarks l WHERE NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT * FROM d WHERE distance_km <= 1.0
"""

TRIP_HEADINGS_SQL = "WITH " + _FIRST_STARTS_SQL + """
SELECT (trunc(degrees(atan2((s.end_lat - s.start_lat)::DOUBLE,
                            (s.end_lon - s.start_lon)::DOUBLE * cos(s.start_lat::DOUBLE))))::INT + 179) AS heading,
       count(*) AS rides
FROM first_start
WHERE NOT (isnan(s.start_lon) OR isnan(s.start_lat) OR isnan(s.end_lon) OR isnan(s.end_lat))
GROUP BY 1
"""
