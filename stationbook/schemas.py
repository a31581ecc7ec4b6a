"""Explicit schemas for the input tables and the station table. Schemas are never inferred."""

# One row per report delivery. ``seq`` is the arrival order; rows that share it are duplicates.
READINGS_SCHEMA = (
    "seq bigint, received_at timestamp, date string, degrees double, station_id string"
)

# The subset of reading columns required for ingestion and stored in report files.
REPORTS_SCHEMA = "seq bigint, date string, degrees double, station_id string"
REPORT_COLUMNS = ("seq", "date", "degrees", "station_id")

# One row per station and day.
STATIONS_SCHEMA = "id string, date date, tmax double, tmin double"
STATION_KEY = ("id", "date")
STATION_COLUMNS = ("id", "date", "tmax", "tmin")

# One row per message in a keyed topic, identified by its partition and offset.
MESSAGES_SCHEMA = "log_offset bigint, log_partition bigint, logged_at timestamp, msg_key binary, msg_value binary"

# One row per request for a station's maximum temperature.
LOOKUP_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, station_id string"
