"""Tests for outlier detection and gap interpolation against hard-coded expected results."""

import math
from datetime import date, timedelta

import pytest

from stationbook.functions.dates import BLOCK_DAYS
from stationbook.operators.series import interpolate_gaps
from stationbook.operators.statistics import find_outliers
from stationbook.session import create_small_dataframe
from tests.support.compare import assert_same_rows, collect_rows

# Chosen so that the gaps below cross the boundary between two date blocks.
DAY = date(1970, 1, 1) + timedelta(BLOCK_DAYS - 2)


def create_series_df(spark, tmax_by_offset):
    rows = [
        ("A", DAY + timedelta(offset), tmax) for offset, tmax in tmax_by_offset.items()
    ]
    return create_small_dataframe(spark, rows, "id string, date date, tmax double")


def test_constant_series_across_multiple_files_have_no_outliers(spark, tmp_path):
    spark.range(300 * 730).repartition(4).selectExpr(
        "string(id % 300) AS id",
        "date_add(DATE '2022-01-01', int(id DIV 300)) AS date",
        "id % 300 / 10 AS tmax",
    ).write.parquet(str(tmp_path / "stations"))
    assert find_outliers(spark.read.parquet(str(tmp_path / "stations"))).count() == 0


def test_outlier_among_sixteen_equal_values_has_z_score_of_four(spark):
    series_df = create_series_df(spark, {**dict.fromkeys(range(16), 0.1), 16: 17.1})
    assert_same_rows(
        find_outliers(series_df),
        [("A", DAY + timedelta(16), 17.1, 4.0)],
        tolerance=1e-9,
    )


def test_interpolates_only_short_gaps_between_valid_readings(spark):
    input_tmax = {
        -1: None,
        0: 1.0,
        1: math.nan,
        2: math.inf,
        4: 9.0,
        9: 0.0,
        10: 5.0,
        11: None,
    }
    interpolated_df = interpolate_gaps(create_series_df(spark, input_tmax), max_gap=3)
    expected_tmax = {0: 1.0, 1: 3.0, 2: 5.0, 3: 7.0, 4: 9.0, 9: 0.0, 10: 5.0}
    expected = [
        ("A", DAY + timedelta(offset), tmax, 0 < offset < 4)
        for offset, tmax in expected_tmax.items()
    ]
    assert_same_rows(interpolated_df, expected)
    assert len(collect_rows(interpolate_gaps(interpolated_df, max_gap=3))) == len(
        expected
    )


def test_rejects_negative_max_gap(spark):
    with pytest.raises(ValueError, match="negative"):
        interpolate_gaps(create_series_df(spark, {}), max_gap=-1)
