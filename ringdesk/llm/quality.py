"""Document quality classifier: a sparse rule ensemble using only text statistics as features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.llm.arrays import limit_arrow_batch_bytes
from ringdesk.llm.columns import has_word, pack_rows, unpack_rows
from ringdesk.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from ringdesk.llm.text_statistics import STATISTICS, text_statistics

SAMPLE_ROWS = 20_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> RuleEnsemble:
    """Train a model to predict `label` from the texts in `docs`, joined to `labels` on `key`.

    At most `sample_rows` labelled rows are used, which bounds both the label broadcast and the
    statistics collected to the driver. Sampling is hash-based, so the model does not depend on
    row order or partitioning.

    Null keys, labels other than 0 and 1, and texts without words are ignored. Duplicate rows count
    once, and a text with both labels counts once for each. Without examples, every score is 0.5.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    train_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    )
    train_labels = _sample_distinct_rows(
        train_labels.dropna().filter(F.col("label").isin(0, 1)), sample_rows, seed
    )
    examples = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(train_labels), "key")
        .select("key", "label", text_statistics("text").alias("statistics"))
        .select("key", "label", "statistics.*")
        .filter(F.col("n_words") > 0)
    )
    table = _sample_distinct_rows(examples, sample_rows, seed).toArrow()
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, table["label"].to_numpy(), seed=seed)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add the probability that each full text is high quality. A null or wordless text scores 0.

    The score depends only on the text and needs no shuffle. Empty input returns an empty DataFrame.
    Other columns are preserved, and an existing `output` column is overwritten.
    """
    return unpack_rows(_compute_scores(docs, model, text), **{output: "score"})


def filter_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float, *, text: str = "text"
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, unchanged."""
    return unpack_rows(
        _compute_scores(docs, model, text).filter(F.col("score") >= threshold)
    )


def _compute_scores(docs: DataFrame, model: RuleEnsemble, text: str) -> DataFrame:
    limit_arrow_batch_bytes(docs.sparkSession)
    features = pack_rows(
        docs, statistics=text_statistics(text), has_word=has_word(text)
    )
    score = F.when(F.col("has_word"), model.probability(F.col("statistics"))).otherwise(
        0.0
    )
    return features.select("row", score.alias("score"))


def _sample_distinct_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    return df.distinct().orderBy(row_hash, *df.columns).limit(sample_size)
