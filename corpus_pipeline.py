"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and tokenise.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns, including any extra ones. Every column is nullable, duplicate
rows are allowed, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.llm import line_dedup, mixing, near_duplicates, pieces, quality, queries
from ringdesk.llm.columns import has_word, pack_rows, unpack_rows
from ringdesk.sources.scratch import materialize_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels` in `sf_dir`; drop texts with no words."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return quality.filter_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; drop documents left with no words.

    `n_chars` is recomputed for modified texts. Input texts that are null or have no words pass
    through unchanged.
    """
    deduplicated = line_dedup.remove_repeated_lines(
        pack_rows(docs, doc_id="doc_id", text="text")
    )
    is_modified = F.size("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return unpack_rows(
        deduplicated.filter(~is_modified | has_word("text")),
        text="text",
        n_chars=n_chars,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, clustered at a similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps a single row for its lowest id, even if that row is duplicated. Texts with
    no words are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the words."""
    weights = mixing.round_robin_weights(queries.MIX_WEIGHTS)
    return mixing.mix_sources(docs, weights, **queries.MIX_BOUNDS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, sampled `piece_ids`, token count and round-trip check result.

    Null text gives null ids and empty text an empty array. Copies of a document get the same ids.
    """
    return queries.encode_and_check(
        docs, pieces.load_vocabulary(queries.piece_model_path())
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate Parquet tables to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
