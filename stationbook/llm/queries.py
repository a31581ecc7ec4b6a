"""Predefined queries over a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationbook.llm import language, packing, pieces, quality, toxicity
from stationbook.llm.corpus import in_fold, read_table, read_texts
from stationbook.llm.embedding_duplicates import embedding_duplicate_groups
from stationbook.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from stationbook.llm.neighbours import nearest_neighbours
from stationbook.llm.shard_search import GraphSearchConfig
from stationbook.llm.token_counts import count_tokens
from stationbook.llm.tokenizer_files import read_tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

PACKING_CONFIG = packing.PackingConfig(end_id=1, tiers=(512, 1024, 2048))
TOKEN_LIMIT = 1024


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality. ``held_out`` labels are not used in training."""
    threshold = quality.fit_quality_threshold(
        read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )
    scored_df = quality.score_quality(threshold.ranked, threshold.least_strength)
    return _as_predictions(scored_df, "good", "strength")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and find toxic passages. ``held_out`` labels are not used in training."""
    docs = read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir))
    return _as_predictions(toxicity.score_toxicity(docs, model), "toxic", "passages")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(1, 3)
    model = language.fit_language_classifier(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "ambiguous",
        "runner_up",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    docs = read_texts(spark, data_dir)
    sequences = packing.pack_documents(
        docs, read_tokenizer_file(WORD_TOKENIZER), PACKING_CONFIG
    )
    return packing.explode_document_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_id",
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_texts(spark, data_dir)
    encoded_df = pieces.encode_documents(
        docs, read_tokenizer_file(PIECE_MODEL), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        read_texts(spark, data_dir), read_tokenizer_file(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 over five-word shingles."""
    return near_duplicate_groups(
        read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
        lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER text <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and duplicate group at cosine similarity >= 0.9."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embedding_duplicate_groups(embeddings, GraphSearchConfig(threshold=0.9))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _is_label_held_out() -> Column:
    return in_fold(0, 5)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def _as_predictions(
    scored_df: DataFrame, prediction_col: str, detail_col: str
) -> DataFrame:
    predicted = F.col(prediction_col).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", predicted, detail_col
    )
