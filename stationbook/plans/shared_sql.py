"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants.

Most are CTEs for use in a ``WITH`` clause.
"""

# True if ``date`` is a valid calendar date in strict yyyy-MM-dd format.
IS_VALID_DATE = """coalesce(
    regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND date >= '0001' AND try_cast(date AS DATE) IS NOT NULL, false)"""

REJECTION_REASON = f"""CASE
    WHEN coalesce(station_id, '') = '' THEN 'station_id'
    WHEN NOT {IS_VALID_DATE} THEN 'date'
    WHEN degrees IS NULL THEN 'degrees' END"""

# checked: deduplicated readings, with a rejection reason if invalid. observed: valid, typed
# readings. latest: the latest valid reading per station and day.
READINGS_CTE = f"""
checked AS (SELECT DISTINCT *, {REJECTION_REASON} AS reason FROM readings),
observed AS (
    SELECT seq, received_at, station_id AS id, try_cast(date AS DATE) AS date,
           degrees AS tmax, degrees - 5 AS tmin
    FROM checked WHERE reason IS NULL),
latest AS (
    SELECT * FROM observed QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC) = 1)
"""

# ingested: the station table after upserting all readings.
INGESTED_CTE = f"""{READINGS_CTE},
ingested AS (
    SELECT id, date, tmax, tmin FROM latest
    UNION ALL
    SELECT id, date, tmax, tmin FROM stations ANTI JOIN latest USING (id, date))
"""

STATISTICS_COLUMNS = (
    "count(*) AS record_count, avg(tmax) AS avg_temp, max(tmax) AS max_temp"
)

# usable: stored rows valid for training, with their hash bucket for the stable split.
USABLE_CTE = """
usable AS (
    SELECT *, (('0x' || left(md5(id || '|' || date), 8))::BIGINT % 10)::INTEGER AS bucket
    FROM stations WHERE NOT isnan(tmax) AND NOT isnan(tmin))
"""

TOPICS_UNION_SQL = """
SELECT 'json' AS topic, * FROM topic_json UNION ALL SELECT 'proto' AS topic, * FROM topic_proto
"""

# decoded: each JSON message, with a rejection reason if invalid. reports: valid, typed messages.
# last_reports: the latest report per station and day. DuckDB's parser allows trailing commas and
# keeps the first of duplicate JSON keys, so this is only correct for topics with neither.
JSON_REPORTS_CTE = f"""
texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_json),
objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
    FROM texts),
members AS (
    SELECT *,
        CASE json_type(body, 'station_id') WHEN 'VARCHAR' THEN body ->> 'station_id' END
            AS station_id,
        CASE json_type(body, 'date') WHEN 'VARCHAR' THEN body ->> 'date' END AS date,
        CASE WHEN json_type(body, 'degrees') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'degrees' AS DOUBLE) END AS degrees
    FROM objects),
decoded AS (
    SELECT *, CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
                   WHEN body IS NULL THEN 'malformed'
                   ELSE {REJECTION_REASON} END AS reason
    FROM members),
reports AS (SELECT * REPLACE (try_cast(date AS DATE) AS date) FROM decoded WHERE reason IS NULL),
last_reports AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, date) - 1 AS superseded FROM reports
    QUALIFY row_number() OVER (
        PARTITION BY station_id, date ORDER BY log_offset DESC, log_partition DESC) = 1)
"""
