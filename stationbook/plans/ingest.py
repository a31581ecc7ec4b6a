"""Batch ingest runs and their effects on the station table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.jobs.ingest import ingest
from stationbook.jobs.statistics import read_statistics
from stationbook.jobs.table import enable_statistics, upsert_readings
from stationbook.operators import upsert
from stationbook.operators.feed import split_by_seq_range
from stationbook.operators.readings import to_observations
from stationbook.operators.statistics import summarise
from stationbook.plans import shared_sql
from stationbook.plans.stores import open_output_store, open_seeded_store
from stationbook.schemas import STATION_COLUMNS, STATION_KEY
from stationbook.session import checkpoint_dataframe, create_small_dataframe
from stationbook.sources.report_files import ReportFiles
from stationbook.sources.station_table import STATION_TABLE, compact, read_stations
from stationbook.sources.store import Dataset, Store
from stationbook.sources.tables import read_table

STATION_MAXIMA = Dataset("maxima", "id string, max_temp double", sort_by=("id",))


def ingest_new_table(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Run an initial ingest, publishing and quarantining readings, and return the new table."""
    store = open_output_store(spark, store_path)
    return read_stations(ingest(store, read_table(spark, data_dir, "readings")).store)


NEW_TABLE_SQL = (
    f"WITH {shared_sql.READINGS_CTE} SELECT id, date, tmax, tmin FROM latest"
)


def ingest_upsert(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert readings, including late corrections, and return the updated station table."""
    store = open_seeded_store(spark, data_dir, store_path)
    return read_stations(ingest(store, read_table(spark, data_dir, "readings")).store)


INGESTED_TABLE_SQL = f"WITH {shared_sql.INGESTED_CTE} SELECT * FROM ingested"


def ingest_report_folder(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    store_path: str | None = None,
) -> DataFrame:
    """Ingest a directory of report files and return the table with each row's source ``seq``."""
    source = ReportFiles(path, file_format)
    with source.parsed_once(source.read(spark)) as records:
        return read_stations(
            ingest(open_output_store(spark, store_path), records).store, "seq"
        )


def ingest_max_records(
    spark: SparkSession,
    data_dir: str,
    max_records: int | None = 1000,
    store_path: str | None = None,
) -> DataFrame:
    """Ingest up to ``max_records`` and return the table with a ``writes`` count per row."""
    readings = read_table(spark, data_dir, "readings")
    store = ingest(open_output_store(spark, store_path), readings, max_records).store
    write_counts = (
        to_observations(readings.filter(F.col("seq") <= F.lit(store.marks["position"])))
        .groupBy(*STATION_KEY)
        .agg(F.count_distinct("seq").alias("writes"))
    )
    return read_stations(store).join(write_counts, list(STATION_KEY))


LIMITED_TABLE_SQL = f"""
WITH {shared_sql.READINGS_CTE}
SELECT id, date, arg_max(tmax, seq) AS tmax, arg_max(tmin, seq) AS tmin, count(*) AS writes
FROM (SELECT * FROM observed ORDER BY seq LIMIT 1000) GROUP BY id, date
"""


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[int | None, ...] = (100, 1000, None),
    store_path: str | None = None,
) -> DataFrame:
    """Ingest once per limit, resuming from the stored position, and return one row per run."""
    readings = read_table(spark, data_dir, "readings")
    root = open_output_store(spark, store_path).root
    rows = []
    for run_number, limit in enumerate(limits, start=1):
        run = ingest(Store.open(spark, root), readings, limit, resume=True)
        table_rows = read_stations(run.store).count()
        rows.append(
            (
                run_number,
                run.stored,
                run.rejected,
                run.first_seq,
                run.last_seq,
                table_rows,
            )
        )
    metrics_ddl = "stored bigint, rejected bigint, first_seq bigint, last_seq bigint, table_rows bigint"
    return create_small_dataframe(spark, rows, f"run int, {metrics_ddl}")


RESUMED_RUNS_SQL = f"""
WITH {shared_sql.READINGS_CTE},
taken AS (
    SELECT *, CASE WHEN stored_before < 100 THEN 1 WHEN stored_before < 1100 THEN 2 ELSE 3 END
        AS run
    FROM (SELECT *, count(*) FILTER (reason IS NULL) OVER (
              ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored_before
          FROM checked))
SELECT run, count(seq) - count(reason) AS stored, count(reason) AS rejected,
       min(seq) AS first_seq, max(seq) AS last_seq,
       (SELECT count(DISTINCT (station_id, date)) FROM taken AS so_far
        WHERE so_far.reason IS NULL AND so_far.run <= runs.run) AS table_rows
FROM (VALUES (1), (2), (3)) AS runs (run) LEFT JOIN taken USING (run) GROUP BY run
"""


def process_during_ingest(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2024, 5, 15, tzinfo=timezone.utc),
    store_path: str | None = None,
) -> DataFrame:
    """Compute statistics on the table snapshot at ``cut`` after committing later readings.

    Use a new store, since an existing one might already contain later readings.
    """
    readings = read_table(spark, data_dir, "readings")
    before_cutoff = F.col("received_at") < F.lit(cut)
    store = open_seeded_store(spark, data_dir, store_path)
    store = upsert_readings(store, readings.filter(before_cutoff)).commit()
    snapshot = read_stations(Store.open(spark, store.root))
    upsert_readings(store, readings.filter(~before_cutoff)).commit()
    return summarise(snapshot)


STATISTICS_AT_CUT_SQL = f"""
WITH {shared_sql.READINGS_CTE},
early AS (
    SELECT id, date, arg_max(tmax, seq) AS tmax FROM observed
    WHERE received_at < TIMESTAMPTZ '2024-05-15 00:00:00+00' GROUP BY id, date)
SELECT id, {shared_sql.STATISTICS_COLUMNS}
FROM (SELECT id, tmax FROM early
      UNION ALL SELECT id, tmax FROM stations ANTI JOIN early USING (id, date))
GROUP BY id
"""


def stations_compaction(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2024, 6, 1, tzinfo=timezone.utc),
    runs: int = 3,
    store_path: str | None = None,
) -> DataFrame:
    """Return the snapshot ``opened`` at ``cut`` and all records of the ``compacted`` table.

    After the snapshot, the table is compacted, upserted with later readings and compacted again.
    Replaced parts are retained for the snapshot's reader; ``Store.free_folded`` removes them once
    that reader is done.
    """
    readings = read_table(spark, data_dir, "readings")
    before_cutoff = F.col("received_at") < F.lit(cut)
    store = open_seeded_store(spark, data_dir, store_path)
    for batch in split_by_seq_range(readings.filter(before_cutoff), runs):
        store = upsert_readings(store, batch).commit()
    snapshot = read_stations(store).select(
        F.lit("opened").alias("state"), *STATION_COLUMNS
    )
    compact(upsert_readings(compact(store), readings.filter(~before_cutoff)).commit())
    compacted = Store.open(spark, store.root).read(STATION_TABLE)
    return snapshot.union(compacted.select(F.lit("compacted"), *STATION_COLUMNS))


OPENED_AND_COMPACTED_SQL = f"""
WITH {shared_sql.INGESTED_CTE},
early AS (
    SELECT id, date, arg_max(tmax, seq) AS tmax, arg_max(tmin, seq) AS tmin FROM observed
    WHERE received_at < TIMESTAMPTZ '2024-06-01 00:00:00+00' GROUP BY id, date)
SELECT 'opened' AS state, * FROM early
UNION ALL SELECT 'opened', id, date, tmax, tmin FROM stations ANTI JOIN early USING (id, date)
UNION ALL SELECT 'compacted', * FROM ingested
"""


def station_stats_refresh(
    spark: SparkSession, data_dir: str, runs: int = 3, store_path: str | None = None
) -> DataFrame:
    """Return the stored statistics after ``runs`` incremental updates, one per ``seq`` range."""
    readings = read_table(spark, data_dir, "readings")
    store = enable_statistics(open_seeded_store(spark, data_dir, store_path)).commit()
    for batch in split_by_seq_range(readings, runs):
        store = upsert_readings(store, batch).commit()
    return read_statistics(store)


INGESTED_STATISTICS_SQL = f"""
WITH {shared_sql.INGESTED_CTE} SELECT id, {shared_sql.STATISTICS_COLUMNS} FROM ingested GROUP BY id
"""


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates of an ingest run, for review or downstream consumers."""
    stations, readings = (
        read_table(spark, data_dir, name) for name in ("stations", "readings")
    )
    return upsert.compute_net_changes(stations, readings)


NET_CHANGES_SQL = f"""
WITH {shared_sql.READINGS_CTE}
SELECT new.id, new.date, CASE WHEN old.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       old.tmax AS old_tmax, old.tmin AS old_tmin, new.tmax AS new_tmax, new.tmin AS new_tmin
FROM latest AS new LEFT JOIN stations AS old ON new.id = old.id AND new.date = old.date
WHERE old.tmax IS DISTINCT FROM new.tmax OR old.tmin IS DISTINCT FROM new.tmin
"""


def station_max_changes(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Write every station's post-ingest maximum and return the stations whose maximum changed."""
    stations, readings = (
        read_table(spark, data_dir, name) for name in ("stations", "readings")
    )
    maxima = checkpoint_dataframe(upsert.compute_old_and_new_maxima(stations, readings))
    new_maxima = maxima.withColumnRenamed("new_max", "max_temp")
    open_output_store(spark, store_path).replace({STATION_MAXIMA: new_maxima}).commit()
    return upsert.find_changed_maxima(maxima)


CHANGED_MAXIMA_SQL = f"""
WITH {shared_sql.INGESTED_CTE}
SELECT id, old_max, new_max,
       CASE WHEN old_max IS NULL THEN 'new' WHEN new_max > old_max THEN 'raised' ELSE 'lowered' END
           AS change
FROM (SELECT id, max(tmax) AS new_max FROM ingested GROUP BY id)
LEFT JOIN (SELECT id, max(tmax) AS old_max FROM stations GROUP BY id) USING (id)
WHERE old_max IS DISTINCT FROM new_max
"""
