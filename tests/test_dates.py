"""Tests for date and time expressions. The invalid dates are deliberately corrupted."""

from datetime import date, datetime, timezone
from itertools import combinations, product

from pyspark.sql import functions as F

from stationbook.functions.dates import parse_day, utc_day, utc_hour
from stationbook.session import create_small_dataframe
from tests.support.brute_force import parse_date
from tests.support.compare import collect_rows


def test_parse_day_accepts_only_valid_dates_in_strict_iso_format(spark):
    # Generate every combination of replacing, deleting or expanding up to three characters of a date.
    replacements = ["", "0", "9", "-", "+", " ", "T", "\t", "\x7f", "é", "1 "]
    date_strings = {
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1900-02-29",
        "9999-12-31",
        None,
    }
    for positions in combinations(range(10), 3):
        for substitutions in product(replacements, repeat=3):
            edits = dict(zip(positions, substitutions))
            date_strings.add(
                "".join(edits.get(i, char) for i, char in enumerate("2024-02-29"))
            )
    df = create_small_dataframe(spark, zip(date_strings), "text string")
    parsed = dict(collect_rows(df.withColumn("day", parse_day(F.col("text")))))
    assert parsed == {text: parse_date(text) for text in date_strings}


def test_utc_day_and_hour_truncate_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    df = create_small_dataframe(spark, [(timestamp,)], "instant timestamp")
    result_df = df.select(utc_day(F.col("instant")), utc_hour(F.col("instant")))
    assert collect_rows(result_df) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=timezone.utc))
    ]
