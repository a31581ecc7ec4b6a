"""Application configuration: nested defaults with per-key overrides from a JSON file."""

from __future__ import annotations

import copy
import json
from collections.abc import Collection, Mapping
from pathlib import Path
from typing import Any

from stationbook.models.sweep import DEPTHS
from stationbook.models.trees import SAVED_DEPTH
from stationbook.operators.messages import CODECS, LOG_PARTITIONS
from stationbook.operators.readings import TMIN_OFFSET
from stationbook.sources.report_files import FORMATS
from stationbook.sources.tables import MAX_FILES_PER_BATCH

Config = dict[str, Any]

# Backends for the topic and table: "files" for a store, "services" for Kafka and Cassandra.
BACKENDS = ("files", "services")

DEFAULTS: Config = {
    "backend": "files",
    "source": {
        "path": "reports",
        "format": "json",
        "files_per_batch": MAX_FILES_PER_BATCH,
        "poll": "10 seconds",
    },
    "ingest": {
        "codec": "json",
        "log_partitions": LOG_PARTITIONS,
        "tmin_offset": TMIN_OFFSET,
    },
    "store": {"path": "store"},
    "model": {
        "path": "models/tree",
        "depths": list(DEPTHS),
        "saved_depth": SAVED_DEPTH,
    },
    "spark": {"app_name": "stationbook", "executor_memory": None, "settings": {}},
    # Connection and delivery settings for the services, and the lookup cache size.
    "kafka": {
        "bootstrap_servers": ["localhost:9092"],
        "topic": "temperatures",
        "retries": 10,
        "retry_backoff_ms": 500,
        "connector": "kafka",
    },
    "cassandra": {
        "contact_points": ["localhost"],
        "port": 9042,
        "keyspace": "weather",
        "username": None,
        "password": None,
        "replication_factor": 3,
        "connector": "org.apache.spark.sql.cassandra",
    },
    "cache": {"capacity": 10},
}


class ConfigError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


def apply_overrides(overrides: Mapping[str, Any], base: Config = DEFAULTS) -> Config:
    """Deep-merge ``overrides`` into a copy of ``base``. Unspecified keys keep their values."""
    config = _merge_config(copy.deepcopy(base), overrides, path=())
    _check_choice("backend", config["backend"], BACKENDS)
    _check_choice("source.format", config["source"]["format"], FORMATS)
    _check_choice("ingest.codec", config["ingest"]["codec"], tuple(CODECS))
    return config


def load_config(path: str | None) -> Config:
    """Return the defaults, overridden by the JSON file at ``path`` if one is given."""
    if path is None:
        return apply_overrides({})
    try:
        overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ConfigError(f"cannot read the configuration {path}: {error}") from error
    return apply_overrides(overrides)


def _merge_config(current: Any, override: Any, path: tuple[str, ...]) -> Any:
    if not isinstance(current, dict):
        return override
    section = ".".join(path) or "the configuration"
    if not isinstance(override, Mapping):
        raise ConfigError(f"{section} must be an object")
    unknown_keys = sorted(override.keys() - current.keys())
    if unknown_keys and path != ("spark", "settings"):
        raise ConfigError(f"{section} has unknown keys: {', '.join(unknown_keys)}")
    return current | {
        key: _merge_config(current.get(key), value, (*path, key))
        for key, value in override.items()
    }


def _check_choice(name: str, value: Any, choices: Collection[str]) -> None:
    if value not in choices:
        raise ConfigError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
