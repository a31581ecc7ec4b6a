"""Tests for train/test splits, binned decision trees, depth sweeps and model persistence."""

import hashlib
import math
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median, pstdev

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import functions as F

from stationbook.jobs.process import STATIONS_VIEW
from stationbook.jobs.training import save_and_reload
from stationbook.models.binning import BinnedExamples, compute_bin_centers
from stationbook.models.examples import (
    Task,
    random_split,
    filter_usable_rows,
    with_features,
)
from stationbook.models.sweep import Trial, select_best_trial
from stationbook.models.trees import (
    load_tree,
    predict,
    save_tree,
    train_tree,
    read_tree_nodes,
)
from stationbook.plans import models, processing, streams
from stationbook.plans.stations import STATISTICS_SQL
from stationbook.session import create_small_dataframe
from stationbook.sources.tables import read_table
from tests.support.brute_force import (
    distinct,
    is_valid,
    get_latest_degrees,
    load,
    parse_date,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.support.tables import write_tables

DEPTHS = [1, 5, 10, 15, 20]


def get_training_examples(rows):
    """Drop rows with null or NaN temperatures and add ``is_train`` from the stable hash-based split."""
    valid_rows = [
        r for r in rows if all(v is not None and v == v for v in (r["tmax"], r["tmin"]))
    ]
    digests = (
        hashlib.md5(f"{r['id']}|{r['date']}".encode()).hexdigest() for r in valid_rows
    )
    return [
        {**r, "is_train": int(d[:8], 16) % 10 < 8} for r, d in zip(valid_rows, digests)
    ]


def split_train_test(rows):
    return [r for r in rows if r["is_train"]], [r for r in rows if not r["is_train"]]


def rms(errors):
    return math.sqrt(fmean(error * error for error in errors))


def compute_rmse(predictions):
    return rms(row["prediction"] - row["tmax"] for row in predictions)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def filled_dir(request):
    """Return each non-empty data directory: the realistic sample, then the synthetic edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def days(filled_dir):
    return get_training_examples(load(filled_dir, "stations"))


@pytest.fixture(scope="module")
def predicted(spark, filled_dir):
    return collect_records(models.tree_predictions(spark, filled_dir))


def test_random_split_is_uniform_seeded_and_independent_of_partitioning(
    spark, filled_dir, days
):
    split = collect_rows(models.split_random(spark, filled_dir))
    assert_same_rows([row[:2] for row in split], [(r["id"], r["date"]) for r in days])
    groups = defaultdict(list)
    for _, day, is_train in split:
        groups["all"].append(is_train)
        groups[day.replace(day=1)].append(is_train)
    for train_flags in groups.values():
        assert len(train_flags) < 100 or abs(fmean(train_flags) - 0.8) <= 2 / math.sqrt(
            len(train_flags)
        )

    repartitioned_df = (
        filter_usable_rows(read_table(spark, filled_dir, "stations"))
        .repartition(5)
        .select("id", "date")
    )
    assert_same_rows(random_split(repartitioned_df), split)
    matching_rows = set(collect_rows(random_split(repartitioned_df, seed=42))) & set(
        split
    )
    assert len(matching_rows) / len(split) == pytest.approx(0.8**2 + 0.2**2, abs=0.04)


def test_binned_training_matches_row_level_training(spark):
    # With at most 32 distinct values per feature, both methods consider the same thresholds.
    df = spark.range(3_000).selectExpr(
        "double(id % 19 - 4) AS a",
        "double(pmod(xxhash64(id), 23)) AS b",
        "sin(a) * 9 + sqrt(b) + pmod(hash(id), 100) / 70 AS label",
        "true AS is_train",
    )
    task = Task(("a", "b"), "label")
    features_df = with_features(df, task).withColumn(
        "features", array_to_vector("features")
    )
    reference_df = (
        DecisionTreeRegressor(maxDepth=4).fit(features_df).transform(features_df)
    )
    binned_df = predict(train_tree(BinnedExamples.of(df, task), depth=4), df)
    columns = ("a", "b", "prediction")
    assert_same_rows(
        collect_rows(binned_df, *columns),
        collect_rows(reference_df, *columns),
        tolerance=1e-9,
    )


def test_bin_centers_are_quantiles_except_for_low_cardinality_features(spark):
    df = spark.range(1, 801).selectExpr(
        "id AS many", "if(id = 1, -99.9, 0) AS few", "null AS none"
    )
    bin_centers = compute_bin_centers(df, ["many", "few", "none"], bins=4)
    assert bin_centers == [[100.0, 300.0, 500.0, 700.0], [-99.9, 0.0], []]


def test_frequent_value_occupies_only_one_bin(spark):
    df = spark.range(5_000).selectExpr("if(id < 4000, 0, id) AS mostly_zero")
    assert len(compute_bin_centers(df, ["mostly_zero"], bins=32)[0]) == 32


def test_binning_preserves_accuracy_for_narrow_feature_with_large_offset(spark):
    df = spark.range(3_000).selectExpr(
        "100000 + id / 75 AS x", "x AS label", "true AS is_train"
    )
    task = Task(("x",), "label")
    features_df = with_features(df, task).withColumn(
        "features", array_to_vector("features")
    )
    reference_df = (
        DecisionTreeRegressor(maxDepth=10).fit(features_df).transform(features_df)
    )
    binned_df = predict(train_tree(BinnedExamples.of(df, task)), df)
    errors = [
        rms(p - x for x, p in collect_rows(result, "x", "prediction"))
        for result in (binned_df, reference_df)
    ]
    assert errors[0] < 1.1 * errors[1]


def create_examples_df(spark, *rows):
    return create_small_dataframe(
        spark, rows, "tmax double, tmin double, is_train boolean"
    )


def test_rows_with_infinite_labels_are_included_in_node_statistics(spark, tmp_path):
    rows = [
        (1.0, 0.0, True),
        (9.0, math.inf, True),
        (math.inf, 5.0, True),
        (-math.inf, 0.0, False),
    ]
    df = create_examples_df(spark, *rows)
    examples = BinnedExamples.of(df)
    tree = save_and_reload(spark, train_tree(examples), str(tmp_path))
    assert collect_rows(predict(tree, df), "prediction") == [
        (1.0,),
        (math.inf,),
        (math.inf,),
        (1.0,),
    ]
    nodes = collect_rows(
        read_tree_nodes(spark, tree), "node", "train_rows", "prediction"
    )
    assert nodes == [(1, 3, math.inf), (2, 1, 1.0), (3, 2, math.inf)]
    assert tree.test_rmse(examples) == math.inf


def test_tree_is_single_leaf_without_finite_labels(spark, tmp_path):
    df = create_examples_df(spark, (math.inf, 1.0, True), (-math.inf, 2.0, True))
    tree = save_and_reload(spark, train_tree(BinnedExamples.of(df)), str(tmp_path))
    assert_same_rows(read_tree_nodes(spark, tree), [(1, None, None, 2, math.nan)])


def test_exported_models_load_with_spark_ml(spark, filled_dir, days, tmp_path):
    first, second = collect_rows(models.model_export(spark, filled_dir, str(tmp_path)))
    label_stddev = pstdev(row["tmax"] for row in days)
    assert first[:5] == (1, 1, 3, len(days), 0) and 0 < first[5] < label_stddev
    assert (
        second[:2] + second[3:5] == (2, 10, len(days), 0)
        and 0 < second[5] < 0.4 * label_stddev
    )
    assert DecisionTreeRegressionModel.load(str(tmp_path)).numNodes == second[2] >= 31


def test_save_tree_overwrites_model_saved_by_spark_ml(spark, tmp_path):
    examples = BinnedExamples.of(
        create_examples_df(spark, *((n / 2, 0.0, True) for n in range(8)))
    )
    path = str(tmp_path / "tree")
    train_tree(examples, depth=1).model.save(path)
    save_tree(spark, train_tree(examples, depth=2), path)
    assert DecisionTreeRegressionModel.load(path).numNodes == 7


def test_prediction_is_mean_of_training_labels_in_leaf(spark, data_dir):
    rows = collect_records(models.tree_predictions(spark, data_dir))
    columns = ("id", "date", "tmax", "is_train")
    expected = get_training_examples(load(data_dir, "stations"))
    assert_same_rows(
        *(
            [tuple(r[name] for name in columns) for r in records]
            for records in (rows, expected)
        )
    )
    leaves = defaultdict(list)
    for row in split_train_test(rows)[0]:
        leaves[row["prediction"]].append(row["tmax"])
    assert {row["prediction"] for row in rows} == set(leaves)
    assert list(leaves) == pytest.approx(
        [fmean(labels) for labels in leaves.values()], abs=1e-9
    )


def test_depth_sweep_metrics_match_row_level_errors(
    spark, filled_dir, predicted, tmp_path
):
    sweep = collect_records(
        models.depth_sweep(spark, filled_dir, model_path=str(tmp_path))
    )
    train, test = split_train_test(predicted)
    train_mean = fmean(row["tmax"] for row in train)
    baseline_rmse = rms(row["tmax"] - train_mean for row in test)
    assert [row["depth"] for row in sweep] == DEPTHS
    for row in sweep:
        assert (row["train_rows"], row["test_rows"], row["error"]) == (
            len(train),
            len(test),
            None,
        )
        assert row["baseline_rmse"] == pytest.approx(baseline_rmse)
        assert (
            0
            < row["rmse"]
            < (baseline_rmse if row["depth"] == 1 else 0.6 * baseline_rmse)
        )
    assert sweep[2]["rmse"] == pytest.approx(compute_rmse(test), rel=1e-9)
    assert load_tree(spark, str(tmp_path)).model.getMaxDepth() == 10


def test_depth_sweep_continues_after_failed_trial(spark, filled_dir, tmp_path):
    task = Task(("tmin",), "tmax")
    failed, succeeded = collect_records(
        models.depth_sweep(spark, filled_dir, task, [31, 10], str(tmp_path))
    )
    assert failed["rmse"] is None and "maxDepth" in failed["error"]
    assert succeeded["rmse"] > 0 and succeeded["error"] is None
    assert load_tree(spark, str(tmp_path)).task == task


def test_select_best_trial_breaks_ties_by_smallest_depth():
    rmse_by_depth = {20: 1.0, 10: 1.0 + 1e-12, 5: 1.001, 1: None}
    assert (
        select_best_trial(
            [Trial(depth, rmse=rmse) for depth, rmse in rmse_by_depth.items()]
        ).depth
        == 10
    )
    assert (
        select_best_trial([Trial(5, rmse=math.nan), Trial(9, rmse=math.nan)]).depth == 5
    )
    assert select_best_trial([Trial(1, error="failed")]) is None


def test_saves_best_model(spark, filled_dir, tmp_path):
    rows = collect_records(models.best_depth_model(spark, filled_dir, str(tmp_path)))
    (best,) = [row for row in rows if row["is_best"]]
    assert best["saved_rmse"] == pytest.approx(
        min(row["rmse"] for row in rows), rel=1e-9
    )
    assert [row for row in rows if row["saved_rmse"] is not None] == [best]
    assert load_tree(spark, str(tmp_path)).model.getMaxDepth() == best["depth"]


def test_saved_node_statistics_match_training_rows(spark, data_dir):
    nodes = collect_records(models.saved_tree_nodes(spark, data_dir))
    train, _ = split_train_test(get_training_examples(load(data_dir, "stations")))
    rows_by_node = {1: train} if train else {}
    for node in nodes:
        rows, node_id, feature = (
            rows_by_node.pop(node["node"]),
            node["node"],
            node["feature"],
        )
        assert node["train_rows"] == len(rows) and node_id < 2**11
        assert node["prediction"] == pytest.approx(
            fmean(row["tmax"] for row in rows), abs=1e-9
        )
        if feature:
            rows_by_node[2 * node_id] = [
                row for row in rows if row[feature] <= node["threshold"]
            ]
            rows_by_node[2 * node_id + 1] = [
                row for row in rows if row[feature] > node["threshold"]
            ]
    assert not rows_by_node
    assert not train or len(nodes) >= 31


def test_error_metrics_by_station(spark, filled_dir, predicted):
    train, test = split_train_test(predicted)
    train_mean = fmean(row["tmax"] for row in train)
    expected = []
    for station_id in {row["id"] for row in test}:
        rows = [row for row in test if row["id"] == station_id]
        errors = [row["prediction"] - row["tmax"] for row in rows]
        baseline_rmse = rms(row["tmax"] - train_mean for row in rows)
        expected.append(
            (station_id, len(rows), baseline_rmse, rms(errors), fmean(errors))
        )
    assert_same_rows(
        models.station_model_error(spark, filled_dir), expected, tolerance=1e-9
    )


def test_saved_model_scores_consistently_in_batch_and_streaming(spark, filled_dir):
    readings = load(filled_dir, "readings")
    batch_rows = collect_rows(models.saved_model_scoring(spark, filled_dir))
    expected = [
        (*key, value)
        for key, value in get_latest_degrees(readings).items()
        if value == value
    ]
    assert_same_rows([row[:-1] for row in batch_rows], expected)

    stream_rows = collect_rows(streams.stream_scoring(spark, filled_dir))
    valid_readings = [
        r for r in distinct(readings) if is_valid(r) and not math.isnan(r["degrees"])
    ]
    expected = [
        (r["seq"], r["station_id"], parse_date(r["date"]), r["degrees"])
        for r in valid_readings
    ]
    assert_same_rows([row[:-1] for row in stream_rows], expected)

    scores = [row[-2:] for row in batch_rows + stream_rows]
    assert len(set(scores)) == len(dict(scores))
    assert median(abs(tmax - prediction) for tmax, prediction in scores) < 1.5


def test_retraining_overwrites_saved_model(spark, filled_dir, days, tmp_path):
    rows_by_key = {
        (row["id"], row["date"]): row for row in load(filled_dir, "stations")
    }
    for (station_id, day), degrees in get_latest_degrees(
        load(filled_dir, "readings")
    ).items():
        rows_by_key[station_id, day] = {
            "id": station_id,
            "date": day,
            "tmax": degrees,
            "tmin": degrees - 5,
        }
    train, test = split_train_test(get_training_examples(rows_by_key.values()))

    before, after = collect_rows(models.model_retrain(spark, filled_dir, str(tmp_path)))
    assert before[:3] == ("before", len(split_train_test(days)[0]), len(test))
    assert after[:3] == ("after", len(train), len(test))
    labels = [row["tmax"] for row in test]
    if any(map(math.isinf, labels)):
        assert before[3] == math.inf and not math.isfinite(after[3])
    else:
        assert max(before[3], after[3]) < 0.6 * pstdev(labels)
    test_df = create_small_dataframe(
        spark, [(r["tmax"], r["tmin"]) for r in test], "tmax double, tmin double"
    )
    predictions = collect_records(predict(load_tree(spark, str(tmp_path)), test_df))
    assert compute_rmse(predictions) == pytest.approx(after[3], rel=1e-9, nan_ok=True)


def test_next_day_rmse_is_comparable_to_persistence_baseline(spark, filled_dir, days):
    prev_tmax = {(row["id"], row["date"] + timedelta(1)): row["tmax"] for row in days}
    train, test = split_train_test(
        [row for row in days if (row["id"], row["date"]) in prev_tmax]
    )
    persistence_rmse = rms(
        row["tmax"] - prev_tmax[row["id"], row["date"]] for row in test
    )
    sweep = collect_rows(models.next_day_sweep(spark, filled_dir))
    expected = [(depth, len(train), len(test), persistence_rmse) for depth in DEPTHS]
    assert_same_rows([row[:-1] for row in sweep], expected, tolerance=1e-9)
    assert 0.35 < min(row[-1] for row in sweep) / persistence_rmse < 1.35


def test_next_day_forecast_uses_latest_valid_record_per_station(
    spark, filled_dir, days
):
    latest_records = {
        row["id"]: row for row in sorted(days, key=lambda row: row["date"])
    }.values()
    forecasts = collect_rows(models.next_day_forecast(spark, filled_dir))
    expected = [
        (r["id"], r["date"] + timedelta(1), r["tmax"], r["tmin"])
        for r in latest_records
    ]
    assert_same_rows([row[:-1] for row in forecasts], expected)
    assert median(abs(row[2] - row[-1]) for row in forecasts) < 3


def test_processing_reports_station_statistics_and_model_metrics(
    spark, filled_dir, days
):
    report_df = processing.process_stations(spark, filled_dir)
    statistics_df = report_df.filter("kind = 'station'").withColumn("id", F.col("name"))
    assert_matches_sql(
        statistics_df.drop("kind", "name", "rmse"), STATISTICS_SQL, filled_dir
    )
    rmse_by_model = dict(
        collect_rows(report_df.filter("kind = 'model'"), "name", "rmse")
    )
    label_stddev = pstdev(row["tmax"] for row in days)
    assert list(rmse_by_model) == [f"depth={depth}" for depth in DEPTHS]
    assert 0 < rmse_by_model.pop("depth=1") < label_stddev
    assert all(0 < rmse < 0.6 * label_stddev for rmse in rmse_by_model.values())
    assert spark.table(STATIONS_VIEW).count() == len(load(filled_dir, "stations"))


@pytest.mark.parametrize(
    "query",
    [
        models.depth_sweep,
        models.best_depth_model,
        models.station_model_error,
        models.saved_model_scoring,
        models.model_export,
        models.next_day_sweep,
        models.next_day_forecast,
        processing.process_stations,
        processing.ingest_and_process,
        streams.stream_scoring,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


@pytest.mark.parametrize("is_train", [True, False])
def test_empty_train_or_test_set_returns_no_error_metrics(spark, tmp_path, is_train):
    january_rows = (
        {"id": "A", "date": date(2024, 1, n), "tmax": 1.0, "tmin": 0.0}
        for n in range(1, 32)
    )
    day = next(
        row["date"]
        for row in get_training_examples(january_rows)
        if row["is_train"] == is_train
    )
    source_dir = write_tables(tmp_path, stations=[("A", day, 1.0, 0.0)])
    assert models.depth_sweep(spark, source_dir).count() == 0
    assert models.tree_predictions(spark, source_dir).count() == is_train
    expected = (int(is_train), int(not is_train), None)
    assert collect_rows(models.model_retrain(spark, source_dir)) == [
        ("before", *expected),
        ("after", *expected),
    ]
