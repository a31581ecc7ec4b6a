"""The processing job, run standalone or after an ingest run."""

from pyspark.sql import DataFrame, SparkSession

from stationbook.application import Application, RunPlan
from stationbook.config import apply_overrides, load_config
from stationbook.jobs.process import process
from stationbook.plans.stores import resolve_model_path, open_seeded_store
from stationbook.sources.tables import read_table, table_path


def process_stations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report statistics per station and error per tree depth, and save the depth-10 tree."""
    stations = read_table(spark, data_dir, "stations")
    return process(stations, resolve_model_path(spark, model_path)).report()


def ingest_and_process(
    spark: SparkSession,
    data_dir: str,
    max_records: int | None = None,
    config_path: str | None = None,
    model_path: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Run ``--ingest --process`` and report the top 20 stations by row count and error per depth.

    A config file can set everything except the source, store and model locations.
    """
    config = load_config(config_path)
    run_plan = RunPlan(ingest=True, max_records=max_records, process=True)
    overrides = {
        "backend": "files",
        "source": {"path": table_path(data_dir, "readings"), "format": "parquet"},
        "store": {"path": open_seeded_store(spark, data_dir, store_path).root},
        "model": {"path": resolve_model_path(spark, model_path)},
    }
    return (
        Application(spark, apply_overrides(overrides, base=config))
        .run(run_plan)
        .report()
    )
