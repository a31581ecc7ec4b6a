"""Batch and streaming source that loads readings from a directory of report files."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stationbook.functions.batches import evaluate_once
from stationbook.functions.json_codec import REPORT_FIELDS, decode_json, encode_json
from stationbook.schemas import REPORT_COLUMNS, REPORTS_SCHEMA
from stationbook.session import cached
from stationbook.sources.tables import build_file_stream_reader

# Column holding the raw bytes of a malformed record. Such records have a null ``seq``.
UNREADABLE = "unreadable"

FORMATS = ("json", "parquet", "orc")
_JSON_LINE_FIELDS = {"seq": "bigint", **REPORT_FIELDS}


@dataclass(frozen=True)
class ReportFiles:
    """A directory of report files, read as ``seq, date, degrees, station_id, unreadable``.

    A record without an integer ``seq`` cannot be ordered by arrival and is marked unreadable,
    as is a JSON line that is not a single object. Blank lines are skipped.
    """

    path: str
    format: str = "json"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown report format {self.format!r}, expected one of {FORMATS}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the directory as a batch."""
        return self._load(spark.read)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream records from existing and newly arriving files."""
        return self._load(build_file_stream_reader(spark, files_per_batch))

    def parsed_once(self, records_df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache parsed JSON records within a ``with`` block. Columnar files are cheaper to rescan."""
        return cached(records_df) if self.format == "json" else nullcontext(records_df)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.format == "json":
            raw_record = F.col("value").cast("binary")
            lines_df = reader.text(self.path).filter(F.trim("value") != "")
            report = evaluate_once(decode_json(raw_record, _JSON_LINE_FIELDS))
            df = lines_df.withColumn("report", report).select("value", "report.*")
        else:
            raw_record = encode_json(F.struct(*REPORT_COLUMNS)).cast("binary")
            df = reader.format(self.format).schema(REPORTS_SCHEMA).load(self.path)
        return df.select(
            *REPORT_COLUMNS, F.when(F.isnull("seq"), raw_record).alias(UNREADABLE)
        )


def write_json_reports(readings_df: DataFrame, path: str) -> None:
    """Write readings to a new directory as JSON lines that round-trip losslessly."""
    readings_df.select(encode_json(F.struct(*REPORT_COLUMNS))).write.text(path)
