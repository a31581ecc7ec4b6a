"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from stationbook.plans import ingest, lookups, models, stations, streams, topics
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.ingest_new_table: ingest.NEW_TABLE_SQL,
    ingest.ingest_upsert: ingest.INGESTED_TABLE_SQL,
    ingest.ingest_max_records: ingest.LIMITED_TABLE_SQL,
    ingest.ingest_resume: ingest.RESUMED_RUNS_SQL,
    ingest.process_during_ingest: ingest.STATISTICS_AT_CUT_SQL,
    ingest.station_stats_refresh: ingest.INGESTED_STATISTICS_SQL,
    ingest.stations_compaction: ingest.OPENED_AND_COMPACTED_SQL,
    ingest.upsert_changes: ingest.NET_CHANGES_SQL,
    ingest.station_max_changes: ingest.CHANGED_MAXIMA_SQL,
    stations.station_stats: stations.STATISTICS_SQL,
    stations.station_stats_top: stations.TOP_STATIONS_SQL,
    stations.station_monthly_stats: stations.MONTHLY_STATISTICS_SQL,
    stations.stations_preview: stations.PREVIEW_SQL,
    stations.stations_row_counts: stations.ROW_COUNTS_SQL,
    stations.stations_clustered_write: stations.CLUSTERED_LAYOUT_SQL,
    stations.daily_network_stats: stations.NETWORK_DAILY_STATISTICS_SQL,
    stations.station_latest_day: stations.LATEST_STATION_RECORDS_SQL,
    stations.station_gaps: stations.GAPS_SQL,
    stations.station_series_fill: stations.INTERPOLATED_SERIES_SQL,
    stations.station_record_highs: stations.RECORD_HIGHS_SQL,
    stations.station_rolling_stats: stations.ROLLING_STATISTICS_SQL,
    stations.station_outliers: stations.OUTLIERS_SQL,
    lookups.station_max: lookups.HIGHEST_TEMPERATURE_SQL,
    lookups.station_keyed_read: lookups.STATION_HISTORIES_SQL,
    lookups.station_max_lookup: lookups.ANSWERS_SQL,
    lookups.lookup_during_ingest: lookups.ANSWERS_WHEN_REQUESTED_SQL,
    lookups.approx_popular_lookups: lookups.MOST_REQUESTED_SQL,
    topics.topic_decode_json: topics.JSON_REPORTS_SQL,
    topics.topic_dead_letters: topics.DEAD_LETTERS_SQL,
    topics.topic_compaction: topics.LAST_MESSAGES_SQL,
    topics.topic_table_audit: topics.TABLE_AUDIT_SQL,
    topics.topic_retry_duplicates: topics.RETRY_DUPLICATES_SQL,
    topics.topic_key_audit: topics.KEY_AUDIT_SQL,
    topics.topic_partition_load: topics.PARTITION_LOAD_SQL,
    streams.ingest_continuous: ingest.INGESTED_TABLE_SQL,
    streams.ingest_restart: streams.INGEST_RECONCILIATION_SQL,
    streams.stream_topic_to_stations: streams.TABLE_AFTER_TOPIC_SQL,
    streams.stream_latest: streams.LATEST_VERSIONS_SQL,
    streams.stream_station_stats: streams.FEED_STATISTICS_SQL,
    streams.stream_ingest_rate: streams.HOURLY_COUNTS_SQL,
    streams.stream_lookups: streams.SERVED_ANSWERS_SQL,
    streams.stream_record_alerts: streams.RECORD_ALERTS_SQL,
    models.training_features: models.FEATURES_SQL,
    models.split_stable: models.STABLE_SPLIT_SQL,
    models.rmse_baseline: models.MEAN_BASELINE_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
