"""Point lookups of a station's maximum temperature and daily history."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationbook.jobs.table import upsert_readings
from stationbook.operators import lookups
from stationbook.operators.point_in_time import get_point_in_time_maxima
from stationbook.plans import shared_sql
from stationbook.plans.stores import open_seeded_store
from stationbook.schemas import STATION_KEY
from stationbook.sources.station_table import read_station
from stationbook.sources.tables import read_table


def station_max(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[str] = ("QX0000001", "x' OR '1'='1"),
) -> DataFrame:
    """Look up the maximum temperature for each station id.

    The second default id demonstrates that lookups are safe from SQL injection.
    """
    for station_id in station_ids:
        lookups.validate_station_id(station_id)
    stations = read_table(spark, data_dir, "stations")
    results = (
        lookups.highest_temperature(stations, station_id) for station_id in station_ids
    )
    return reduce(DataFrame.union, results)


HIGHEST_TEMPERATURE_SQL = """
SELECT station_id, (SELECT max(tmax) FROM stations WHERE id = station_id) AS max_temp
FROM (VALUES ('QX0000001'), ('x'' OR ''1''=''1')) AS asked (station_id)
"""


def station_keyed_read(
    spark: SparkSession,
    data_dir: str,
    station_ids: Sequence[str] = ("QX0000001", "qx0000001", "QX%"),
    store_path: str | None = None,
) -> DataFrame:
    """Upsert the readings, then read each requested station's history by key from the full table.

    The last two default ids demonstrate that matching is case-sensitive and has no wildcards.
    """
    for station_id in station_ids:
        lookups.validate_station_id(station_id)
    store = open_seeded_store(spark, data_dir, store_path)
    store = upsert_readings(store, read_table(spark, data_dir, "readings")).commit()
    histories = (read_station(store, station_id) for station_id in station_ids)
    return reduce(DataFrame.union, histories).orderBy(*STATION_KEY)


STATION_HISTORIES_SQL = f"""
WITH {shared_sql.INGESTED_CTE}
SELECT * FROM ingested WHERE id IN ('QX0000001', 'qx0000001', 'QX%') ORDER BY id, date
"""


def station_max_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the station's maximum temperature for every request in a single batch."""
    maxima = lookups.compute_station_maxima(read_table(spark, data_dir, "stations"))
    requests = read_table(spark, data_dir, "lookup_requests")
    return lookups.answer_requests(requests, maxima).drop("status")


ANSWERS_SQL = """
SELECT request_id, station_id, max_temp
FROM lookup_requests
LEFT JOIN (SELECT id, max(tmax) AS max_temp FROM stations WHERE id <> '' GROUP BY id)
    ON id = station_id
"""


def lookup_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's maximum as of each request's timestamp during an ingest run."""
    tables = ("lookup_requests", "stations", "readings")
    return get_point_in_time_maxima(
        *(read_table(spark, data_dir, name) for name in tables)
    )


ANSWERS_WHEN_REQUESTED_SQL = f"""
WITH {shared_sql.READINGS_CTE},
versions AS (
    SELECT id, tmax, received_at AS visible_from, min(received_at) OVER (
        PARTITION BY id, date ORDER BY seq DESC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hidden_from
    FROM (SELECT * FROM observed UNION ALL BY NAME SELECT * FROM stations WHERE id <> ''))
SELECT request_id, station_id, (
    SELECT max(tmax) FROM versions
    WHERE id = station_id AND coalesce(visible_from <= requested_at, true)
      AND coalesce(requested_at < hidden_from, true)) AS max_temp
FROM lookup_requests
"""


def approx_popular_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested stations, whose lookup results are worth caching."""
    return lookups.get_most_requested_stations(
        read_table(spark, data_dir, "lookup_requests")
    )


MOST_REQUESTED_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, station_id))::INTEGER AS position,
       station_id, count(*) AS requests
FROM lookup_requests WHERE station_id <> '' GROUP BY station_id QUALIFY position <= 10
"""
