from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringdesk.llm import quality
from ringdesk.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tests.llm.corpus import assert_extra_columns_preserved, documents, make_random_text
from tests.support import frame

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def make_labelled_example(doc_id: int) -> tuple[str, int]:
    """Return synthetic text and its label: 1 for prose, 0 for symbol-heavy or repetitive text."""
    text = make_random_text(doc_id, 30 + doc_id % 50)
    low_quality_texts = {
        0: text.replace(" ", "$$$ "),
        1: f"{make_random_text(doc_id, 2)} " * 30,
    }
    return low_quality_texts.get(doc_id % 5, text), int(
        doc_id % 5 not in low_quality_texts
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark,
        [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(200)]
        + [(200, None)],
    )
    edge_case_labels = [(None, 0), (2, None), (3, 7), (200, 1), (4, 1), (999, 0)]
    return docs, frame(
        spark,
        [(doc_id, make_labelled_example(doc_id)[1]) for doc_id in range(200)]
        + edge_case_labels,
        LABELS_SCHEMA,
    )


def test_rule_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    features_pdf = pd.DataFrame(rng.random((4000, 5)), columns=list("abcde"))
    true_probs = np.where((features_pdf.a > 0.5) & (features_pdf.b <= 0.4), 0.9, 0.1)
    labels = (rng.random(4000) < true_probs).astype(float)
    train_features = {
        name: features_pdf[name].to_numpy()[:3000] for name in features_pdf
    }
    model = fit_rule_ensemble(train_features, labels[:3000])

    held_out = features_pdf[3000:]
    margins = model.intercept + sum(
        weight
        * np.all(
            [
                (held_out[name] > threshold) == is_above
                for name, is_above, threshold in rule
            ],
            axis=0,
        )
        for rule, weight in model.weights.items()
    )
    scores_df = spark.createDataFrame(held_out).select(model.probability(F.struct("*")))
    scores = scores_df.toArrow()[0].to_numpy()
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))
    assert np.abs(scores - true_probs[3000:]).mean() < 0.04
    assert 0 < len(model.weights) < 30
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert " if " in str(model)


def test_filters_unseen_low_quality_text_and_scores_edge_cases(spark, labelled):
    model = quality.fit_quality_model(*labelled)
    rows = [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(300, 350)]
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, make_random_text(1, 40)),
        (None, make_random_text(1, 40)),
    ]
    docs = documents(
        spark, [*rows, *edge_case_rows, (4, make_random_text(2, 100_000))]
    ).withColumn("score", F.lit("old"))
    scored = quality.score_quality(docs, model).collect()
    assert [row.score > 0.5 for row in scored[:50]] == [
        bool(make_labelled_example(k)[1]) for k, _ in rows
    ]
    assert [row.score for row in scored[50:53]] == [0, 0, 0]
    assert scored[53].score == scored[54].score and 0 <= scored[55].score <= 1
    assert_extra_columns_preserved(scored)

    filtered_df = quality.filter_quality(docs, model, 0.5)
    assert filtered_df.columns == docs.columns
    assert [row.text for row in filtered_df.collect()] == [
        row.text for row in scored if row.score >= 0.5
    ]


def test_training_sample_is_independent_of_row_order_and_duplicates(labelled):
    docs, labels = labelled
    model = quality.fit_quality_model(docs, labels, sample_rows=80)
    duplicated_dfs = (df.union(df).repartition(3) for df in labelled)
    assert model == quality.fit_quality_model(*duplicated_dfs, sample_rows=80)


def test_single_class_or_empty_training_set_yields_constant_model(labelled):
    docs, labels = labelled
    assert quality.fit_quality_model(docs.limit(0), labels) == RuleEnsemble(0.0, {})
    model = quality.fit_quality_model(docs, labels.where("quality = 1"))
    assert model.intercept > 3 and not model.weights
    assert quality.score_quality(docs.limit(0), model).collect() == []
