from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringdesk.llm import host_rules
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    make_random_text,
    split_words,
)
from tests.support import assert_rows_equal, frame


def compute_text_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    word_chars = len("".join(words))
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        symbol_count,
        len(lines),
        duplicate_lines,
        len(repeated_positions),
    )


def test_document_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "b\t", "é😀# ", "\n", "<|>\x0b", " \x1c"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{make_random_text(1, 50_000)} {make_random_text(1, 9)}",
    ]
    metrics = host_rules.compute_document_metrics(
        documents(spark, enumerate(texts)), "source"
    )
    assert_no_python_udfs(metrics)
    assert_rows_equal(
        metrics,
        [(i, "web", *compute_text_metrics(text)) for i, text in enumerate(texts)],
    )


def test_drops_passing_documents_from_low_quality_hosts(spark, salted):
    good = make_random_text(1, 40)
    short = "too short"
    noisy = make_random_text(2, 40).replace(" ", " | ")
    rows = [
        (1, text, f"fine{i}") for i in range(30) for text in [good] * 18 + [short] * 2
    ]
    rows += [(2, text, "spam") for text in [good] * 10 + [short] * 60 + [noisy] * 60]
    rows += [(3, text, "tiny") for text in (good, short, short)]
    rows += [(None, text, None) for text in [good, noisy, None] + [short] * 50]
    evaluated_rows = host_rules.evaluate_quality_rules(
        documents(spark, rows), "source"
    ).collect()
    kept_counts = Counter(row.doc_id for row in evaluated_rows if row.kept)
    assert len(evaluated_rows) == len(rows) and kept_counts == {1: 540, 3: 1, None: 2}
    assert all(row.base_failed == (row.n_words < 20) for row in evaluated_rows)
    rates = {row.host: row.host_failure_rate for row in evaluated_rows}
    assert (
        rates[None] is None
        and 0.1 < rates["fine0"] < rates["tiny"] < 0.5 < rates["spam"]
    )


def test_smoothed_failure_rates_approximate_true_posterior_mean(spark):
    rng = random.Random(0)
    true_rates = [rng.betavariate(2, 8) for _ in range(1500)]
    rows = [
        (host, rng.random() < true_rates[host])
        for host in range(1500)
        for _ in range(host % 30 + 1)
    ]
    df = frame(spark, rows, {"host": "bigint", "failed": "boolean"})
    for row in host_rules.estimate_host_failure_rates(df, F.col("failed")).collect():
        posterior_mean = (row.failures + 2) / (row.documents + 10)
        assert row.host_failure_rate == pytest.approx(posterior_mean, abs=0.05)


def test_extracts_domain_from_url(spark):
    cases = {
        "HTTPS://me@WWW.A.test.:8/x": "a.test",
        "//m.test?q": "m.test",
        "a": None,
        None: None,
    }
    urls = frame(spark, [(url,) for url in cases], {"url": "string"})
    assert dict(urls.select("url", host_rules.url_domain("url")).collect()) == cases
