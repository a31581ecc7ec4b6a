"""Tests for the application, its configuration and the CLI."""

import json
import os
import signal
import threading
import time
from datetime import date, timedelta

import pytest

from stationbook.application import StationMaxResult, Application
from stationbook.cli import main
from stationbook.config import DEFAULTS, ConfigError, apply_overrides
from stationbook.models.trees import load_tree
from stationbook.plans import processing
from stationbook.plans.ingest import INGESTED_STATISTICS_SQL
from stationbook.sources.station_table import STATION_TABLE
from stationbook.sources.store import Store
from tests.support.compare import assert_matches_sql, collect_rows

DAY = date(2024, 1, 1)


class AppWorkspace:
    """A test directory containing a config file and the reports, store and model it references."""

    def __init__(self, folder):
        self.folder, self.deliveries = folder, 0
        self.overrides = {
            "source": {"path": str(folder / "reports"), "poll": "100 milliseconds"},
            "store": {"path": str(folder / "store")},
            "model": {"path": str(folder / "model")},
            "cache": {"capacity": 2},
        }
        (folder / "reports").mkdir()
        (folder / "config.json").write_text(json.dumps(self.overrides))

    def deliver(self, *reports):
        """Write a JSON Lines source file with one record per ``(station, day, degrees)`` tuple."""
        lines = []
        for station_id, day, degrees in reports:
            self.deliveries += 1
            report = {"date": str(day), "degrees": degrees, "station_id": station_id}
            lines.append(json.dumps({"seq": self.deliveries, **report}))
        staging_path = self.folder / "draft"
        staging_path.write_text("\n".join(lines))
        staging_path.rename(self.folder / "reports" / f"{self.deliveries}.json")

    def command(self, *arguments):
        main(["--config", str(self.folder / "config.json"), *arguments])

    def store(self, spark):
        return Store.open(spark, self.overrides["store"]["path"])


@pytest.fixture
def site(spark, tmp_path):
    return AppWorkspace(tmp_path)


@pytest.fixture
def application(spark, site):
    return Application(spark, apply_overrides(site.overrides))


def test_override_preserves_other_defaults_in_section():
    config = apply_overrides(
        {"kafka": {"retries": 1}, "spark": {"settings": {"any.name": "x"}}}
    )
    assert config["kafka"] == {**DEFAULTS["kafka"], "retries": 1}
    assert config["spark"]["settings"] == {"any.name": "x"}
    assert (DEFAULTS["kafka"]["retries"], DEFAULTS["spark"]["settings"]) == (10, {})


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ([], "the configuration must be an object"),
        ({"kafka": "here"}, "kafka must be an object"),
        ({"kafka": {"retrys": 1}}, "kafka has unknown keys: retrys"),
        ({"backend": "tape"}, "backend must be one of"),
        ({"source": {"format": "xml"}}, "source.format must be one of"),
        ({"ingest": {"codec": ["json"]}}, "ingest.codec must be one of"),
    ],
)
def test_rejects_invalid_config(overrides, complaint):
    with pytest.raises(ConfigError, match=complaint):
        apply_overrides(overrides)


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["--ingest", "--max-records", "-1"],
        ["--ingest", "--lookup", ""],
        ["--resume"],
    ],
    ids=["no step", "negative limit", "empty id", "resume alone"],
)
def test_invalid_arguments_exit_without_writing(site, arguments):
    site.deliver(("A", DAY, 1.0))
    with pytest.raises(SystemExit):
        site.command(*arguments)
    assert not (site.folder / "store").exists()


def test_unreadable_config_fails_without_writing(spark, site, capsys):
    (site.folder / "config.json").write_text('{"store": ')
    with pytest.raises(SystemExit):
        site.command("--ingest")
    assert "cannot read the configuration" in capsys.readouterr().err
    with pytest.raises(ConfigError):
        processing.ingest_and_process(
            spark, "no such folder", config_path="no such file"
        )
    assert not (site.folder / "store").exists()


def test_cli_runs_ingest_before_process_and_lookup(spark, site, capsys):
    site.deliver(*(("A", DAY + timedelta(day), day / 2) for day in range(60)))
    site.command("--lookup", "A", "--process", "--ingest", "--max-records", "50")
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "Stored 50 readings and rejected 0."
    assert "|  A|          50|   12.25|    24.5|" in lines
    assert [line.split(":")[0] for line in lines[-6:-1]] == [
        f"depth={depth}" for depth in (1, 5, 10, 15, 20)
    ]
    assert lines[-1] == "A: 24.5"
    assert load_tree(spark, site.overrides["model"]["path"]).model.getMaxDepth() == 10


def test_cli_resumes_compacts_and_previews(spark, site, capsys):
    site.deliver(("A", DAY, 1.0), ("A", DAY, 9.0), ("B", "today", 2.0))
    site.command("--ingest", "--max-records", "1")
    site.command("--ingest", "--resume", "--compact", "--unused", "--preview")
    lines = capsys.readouterr().out.splitlines()
    assert lines[1] == "Stored 1 readings and rejected 1."
    assert "|  A|2024-01-01| 9.0| 4.0|" in lines
    assert len(site.store(spark).parts_of(STATION_TABLE)) == 1
    assert sum("/stations/part=" in line for line in lines) == 2


def test_follow_shuts_down_gracefully_on_sigterm(spark, site):
    def send_sigterm_after_commit():
        deadline = time.monotonic() + 120
        while site.store(spark).version == 0 and time.monotonic() < deadline:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    site.deliver(("A", DAY, 1.0))
    original_handlers = {
        signum: signal.getsignal(signum) for signum in (signal.SIGINT, signal.SIGTERM)
    }
    threading.Thread(target=send_sigterm_after_commit, daemon=True).start()
    try:
        site.command("--follow")
    finally:
        for signum, handler in original_handlers.items():
            signal.signal(signum, handler)
    assert site.store(spark).marks["stored"] == 1
    assert not spark.streams.active


def test_lookups_and_compaction_run_during_streaming_ingest(spark, site, application):
    def ingest_report(*report):
        site.deliver(report)
        query.processAllAvailable()

    query = application.follow()
    try:
        ingest_report("A", DAY + timedelta(1), 30.0)
        assert application.highest_temperature("A") == StationMaxResult(
            30.0, cached=False
        )
        assert application.highest_temperature("A") == StationMaxResult(
            30.0, cached=True
        )
        ingest_report("A", DAY, 20.0)
        site.deliver(("A", DAY + timedelta(1), 10.0))
        application.compact()
        query.processAllAvailable()
        assert query.isActive and application.highest_temperature("A").max_temp == 20.0
    finally:
        query.stop()
    assert collect_rows(application.history("A"), "tmax") == [(20.0,), (10.0,)]
    assert len(site.store(spark).parts_of(STATION_TABLE)) < 3


def test_rejects_relative_store_path_on_cluster(spark, site, monkeypatch):
    monkeypatch.setattr("stationbook.application.is_cluster", lambda _: True)
    Application(spark, apply_overrides(site.overrides))
    with pytest.raises(ConfigError, match="store.path"):
        Application(spark, apply_overrides({}))


def test_lookups_are_cached_until_ingest_updates_table(site, application):
    site.deliver(("A", DAY, 30.0))
    application.ingest()
    assert application.highest_temperature("A") == StationMaxResult(30.0, cached=False)
    assert application.highest_temperature("A") == StationMaxResult(30.0, cached=True)
    site.deliver(("A", DAY, 10.0))
    application.ingest()
    assert application.highest_temperature("A") == StationMaxResult(10.0, cached=False)


def test_cache_evicts_least_recently_used_entry(application):
    results = [application.highest_temperature(station_id) for station_id in "ABACAB"]
    assert [result.cached for result in results] == [
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert {result.max_temp for result in results} == {None}


def test_process_before_ingest_returns_empty_report(application):
    assert application.process().report().count() == 0


def test_report_after_ingest_lists_top_stations_by_record_count(spark, sample_dir):
    report_df = processing.ingest_and_process(spark, sample_dir)
    stations_df = report_df.filter("kind = 'station'").withColumnRenamed("name", "id")
    top_stations_sql = (
        f"{INGESTED_STATISTICS_SQL} ORDER BY record_count DESC, id LIMIT 20"
    )
    assert_matches_sql(stations_df.drop("kind", "rmse"), top_stations_sql, sample_dir)
    shallow_rmse, *deeper_rmses = (
        rmse for (rmse,) in collect_rows(report_df.filter("kind = 'model'"), "rmse")
    )
    assert len(deeper_rmses) == 4 and all(
        0 < rmse < shallow_rmse for rmse in deeper_rmses
    )
