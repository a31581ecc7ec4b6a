"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, then low-quality documents, then near-duplicates. The remaining documents
are tokenized and packed. Each stage is fitted on, and applied to, exactly the output of the
previous stage.
"""

from pyspark.sql import DataFrame, SparkSession

from stationbook.llm import near_duplicates, packing, quality, toxicity
from stationbook.llm.corpus import read_table, spread
from stationbook.llm.queries import PACKING_CONFIG, WORD_TOKENIZER
from stationbook.llm.tokenizer_files import read_tokenizer_file
from stationbook.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a significant toxic passage."""
    docs = spread(docs)
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents ranked above the quantile that best separates the labelled examples."""
    docs = spread(docs)
    threshold = quality.fit_quality_threshold(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_strength(docs, threshold.ranker, threshold.least_strength)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id."""
    return near_duplicates.drop_near_duplicates(spread(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in a sequence."""
    sequences = packing.pack_documents(
        spread(docs), read_tokenizer_file(WORD_TOKENIZER), PACKING_CONFIG
    )
    return packing.explode_document_pieces(sequences)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to its own subdirectory of ``output_dir``, which the next stage reads.
    ``output_dir`` defaults to a new path in the session's shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(f"{output_dir}/{name}")
    return df
