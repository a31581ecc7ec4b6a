"""Tests that approximate aggregates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from stationbook.plans import stations
from tests.support.brute_force import distinct, is_valid, load
from tests.support.compare import collect_rows


def assert_quantiles(result_df, grouped_values, probabilities):
    values_by_group = defaultdict(list)
    for group, value in grouped_values:
        if value is not None and math.isfinite(value):
            values_by_group[group].append(value)
    rows = collect_rows(result_df)
    assert sorted(row[0] for row in rows) == sorted(values_by_group)
    for group, count, *quantiles in rows:
        values = sorted(values_by_group[group])
        tolerance = 0.005 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_monthly_quantiles(spark, data_dir):
    values = [
        (row["date"].replace(day=1), row["tmax"]) for row in load(data_dir, "stations")
    ]
    result_df = stations.approx_monthly_quantiles(spark, data_dir)
    assert result_df.columns == ["month", "n", "p01", "p25", "p50", "p75", "p99"]
    assert_quantiles(result_df, values, [0.01, 0.25, 0.5, 0.75, 0.99])
