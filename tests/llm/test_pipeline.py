"""Tests for each stage of the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from stationbook.llm.corpus import TABLE_SCHEMAS
from tests.llm.support import EDGE_CASE_ROWS
from tests.support.compare import collect_records, collect_rows


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir, tmp_path_factory):
    """The pipeline's output DataFrames for the sample corpus, keyed by stage name."""
    output_dir = str(tmp_path_factory.mktemp("pipeline"))
    corpus_pipeline.run(spark, corpus_dir, output_dir)
    return {
        name: spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_rows(df.select("doc_id"))}


def test_each_filter_stage_outputs_a_subset_of_its_input_rows(outputs, corpus):
    input_rows = set(collect_rows(corpus))
    for stage in ("toxicity", "quality", "near_duplicates"):
        output_rows = collect_rows(outputs[stage])
        assert outputs[stage].schema == corpus.schema
        assert (
            len(output_rows) == len(set(output_rows)) and set(output_rows) < input_rows
        )
        input_rows = set(output_rows)
    assert collect_doc_ids(outputs["packing"]) == collect_doc_ids(
        outputs["near_duplicates"]
    )


def test_filters_drop_toxic_and_low_quality_documents_and_keep_clean_ones(
    outputs, labels
):
    def compute_retention_rate(condition, stage):
        labelled_ids = collect_doc_ids(labels.where(condition))
        return len(labelled_ids & collect_doc_ids(outputs[stage])) / len(labelled_ids)

    assert compute_retention_rate("toxic = 1", "toxicity") < 0.1
    assert compute_retention_rate("quality = 0", "quality") < 0.05
    assert compute_retention_rate("toxic = 0 AND quality = 1", "quality") > 0.98


def test_deduplication_keeps_lowest_doc_id_per_text(outputs):
    min_id_by_text = dict(
        sorted(collect_rows(outputs["quality"], "text", "doc_id"), reverse=True)
    )
    deduplicated = collect_rows(outputs["near_duplicates"], "text", "doc_id")
    assert set(deduplicated) < set(min_id_by_text.items()) and len(
        deduplicated
    ) > 0.9 * len(min_id_by_text)


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_handles_edge_case_and_empty_corpora_without_labels(
    spark, tmp_path, request, table
):
    request.getfixturevalue(table).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = pa.Table.from_pylist(
        [], to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS["labels"]))
    )
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    first_chunks = collect_records(
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0")
    )
    expected = (
        {doc_id for doc_id, _ in EDGE_CASE_ROWS} - {6} if table == "odd_docs" else set()
    )
    assert (
        len(first_chunks) == len(expected)
        and {chunk["doc_id"] for chunk in first_chunks} == expected
    )
