"""Scratch storage that lets a job's intermediate tables survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationbook.session import get_scratch_dir
from stationbook.sources import files


@dataclass(frozen=True)
class ScratchDirectory:
    """A job-specific directory under the session's shared scratch directory."""

    folder: str

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate its lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def measured(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Like ``table``, but also return an observed metric (the row count by default)."""
        observation = Observation()
        agg_expr = F.count("*") if metric is None else metric
        return (
            self.table(df.observe(observation, agg_expr.alias("value"))),
            observation.get["value"],
        )


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory, deleted on exit. Results must be checkpointed inside the block."""
    with files.temporary_folder(spark, f"{get_scratch_dir(spark)}/{purpose}") as folder:
        yield ScratchDirectory(folder)
