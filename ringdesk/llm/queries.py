"""Predefined queries that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.columns import false_if_null, alias_columns, zero_if_null
from ringdesk.llm import host_rules, licenses, main_text, mixing, pieces, quality
from ringdesk.llm.bottom_k import SimilarityConfig
from ringdesk.llm.embedding_duplicates import find_embedding_duplicate_groups
from ringdesk.llm.line_dedup import remove_repeated_lines
from ringdesk.llm.near_duplicates import find_near_duplicate_groups
from ringdesk.llm.rule_ensemble import RuleEnsemble
from ringdesk.sources.files import SharedPath
from ringdesk.sources.scratch import materialize_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
SMALL_FILE_BYTES = 128 * 2**20

# One fold is held out from training. Scores at or above the threshold count as high quality.
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3

# Weights assigned to the sources round-robin, and the bounds of the mix.
MIX_WEIGHTS = (3, 1, 2)
MIX_BOUNDS = {"volume": 1.5, "max_rate": 2.0}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file that would use only one core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and SharedPath(spark, path).size() <= SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def piece_model_path() -> str:
    """Return the path of the default SentencePiece model under `$TOKENIZER_DIR`."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {PIECE_MODEL}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], PIECE_MODEL)


def is_held_out() -> Column:
    """Return whether the row's `doc_id` is in the fold held out from training."""
    return false_if_null(F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Fit the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out()))


def encode_and_check(docs: DataFrame, vocabulary: pieces.Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `piece_ids`, `n_pieces` and a `lossless` round-trip flag."""
    encoded = pieces.encode(
        docs.select("doc_id", "text"), vocabulary, decoded="decoded"
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        *alias_columns(
            n_pieces=zero_if_null(F.array_size("piece_ids")).cast("bigint"),
            lossless=F.col("decoded").eqNullSafe(F.col("text").cast("string")),
        ),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as sampled piece ids and check that decoding restores its text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_check(
        docs, pieces.load_vocabulary(model_path or piece_model_path())
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on four of the five label folds."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by three-word shingles at a similarity threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and group at a cosine similarity threshold of 0.95."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones and report their positions in each document."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_lines(docs.select("doc_id", "text"))
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document names or quotes, with the position of each notice."""
    docs = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(docs.select("doc_id", "text"), output="notices")
    license_names = F.sort_array(F.array_distinct("notices.license"))
    return scanned.select("doc_id", license_names.alias("licenses"), "notices")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using its source as the host."""
    evaluated = host_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents"), "source"
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *metric_columns,
        "base_failed",
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "host",
        "host_failure_rate",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that each document contributes to the source mix, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    planned = mixing.plan_mix(
        docs, mixing.round_robin_weights(MIX_WEIGHTS), **MIX_BOUNDS
    )
    plan_columns = ["doc_id", "size", "source_size", "target"]
    # Document ids may be null or duplicated, so join the replicated rows back on a surrogate key.
    row_id = F.monotonically_increasing_id().alias("number")
    plan = materialize_table(planned.select(row_id, *plan_columns, "source", "copies"))
    word_counts = (
        mixing.replicate_rows(plan).groupBy("number").agg(F.sum("size").alias("taken"))
    )
    return plan.join(word_counts, "number", "left").select(
        *plan_columns, zero_if_null("taken").alias("taken"), "source", "copies"
    )
