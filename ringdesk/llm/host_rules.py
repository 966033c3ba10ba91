"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail a rule, its remaining documents are rejected too. Small hosts
give noisy estimates, so each failure rate is shrunk towards a beta prior fitted to all hosts.

Only built-in functions are used. Texts are read once and never shuffled. Large hosts are aggregated
map-side, and the join is salted when the host failure rates are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, as_column, alias_columns
from ringdesk.llm.columns import has_word, let, ngram_hashes, text_or_empty, words
from ringdesk.operators.joins import lookup
from ringdesk.sources.scratch import materialize, materialize_table

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Failing any of these rejects a document, regardless of host. Rules are SQL over the metrics.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
# These also flag some good documents, such as code and tables, so they only count against the host.
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

# Prior strength in documents. The lower bound matches a uniform prior. The upper bound lets a
# large host's observed rate dominate even when hosts differ only by sampling noise.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def url_domain(url: ColumnOrName) -> Column:
    """Extract a URL's lowercase host without a `www.` or `m.` prefix, or null if it has no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(
        F.regexp_replace(F.lower(host), r"^(www|m)\.(?=.+\..)|\.$", ""), F.lit("")
    )


def evaluate_quality_rules(
    docs: DataFrame,
    host: ColumnOrName,
    *,
    max_failure_rate: float = 0.5,
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per input row, with its `key`, `host`, metrics, `failed_rules` and flags.

    `base_failed` marks documents that fail a base rule. A document is `kept` unless it fails a base
    rule or its smoothed `host_failure_rate` exceeds `max_failure_rate`.

    Null text counts as empty. Rows without a host are unrelated, so they have no failure rate and
    only the base rules apply. Duplicate rows count separately, and keys may be null or duplicated.
    Texts are never truncated. Empty input produces empty output, and other columns are ignored.
    """
    metrics = materialize_table(
        compute_document_metrics(docs, host, key=key, text=text)
    )
    evaluated = metrics.withColumns(
        {
            "failed_rules": _failed_rule_names({**base_rules, **host_rules}),
            "base_failed": F.size(_failed_rule_names(base_rules)) > 0,
        }
    )
    rates = estimate_host_failure_rates(evaluated, F.size("failed_rules") > 0)
    host_passes = F.coalesce(
        F.col("host_failure_rate") <= max_failure_rate, F.lit(True)
    )
    return lookup(
        evaluated, rates.select("host", "host_failure_rate"), ["host"]
    ).withColumn("kept", ~F.col("base_failed") & host_passes)


def compute_document_metrics(
    docs: DataFrame, host: ColumnOrName, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each document's `key`, `host` and quality metrics over its full text.

    `n_words` and `word_chars` count words and their characters, and `n_symbols` counts matches of
    `SYMBOL_PATTERN`. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts words covered by any repeated `WINDOW_WORDS`-word window.
    """
    tokenized = docs.select(
        *alias_columns(
            key=F.col(key),
            host=as_column(host).cast("string"),
            words=words(text),
            lines=F.filter(F.split(text_or_empty(text), "\n"), has_word),
            n_symbols=F.regexp_count(text_or_empty(text), F.lit(SYMBOL_PATTERN)),
        )
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let(
            ngram_hashes(F.col("words"), WINDOW_WORDS), _count_repeated_words
        ),
    }
    metric_columns = (
        count.cast("bigint").alias(name) for name, count in counts.items()
    )
    return tokenized.select(F.col("key").alias(key), "host", *metric_columns)


def estimate_host_failure_rates(docs: DataFrame, failed: Column) -> DataFrame:
    """Return each `host` with its `documents`, `failures` and posterior mean failure rate."""
    host_counts = materialize(
        docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(*alias_columns(documents=F.count("*"), failures=F.count_if(failed)))
    )
    mean, strength = _fit_beta_prior(host_counts)
    rate = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return host_counts.withColumn("host_failure_rate", rate)


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a very large one does not dominate. The rate observed in n
    documents has variance mean * (1 - mean) * (1 / n + (1 - 1 / n) / (strength + 1)).
    """
    rate = F.col("failures") / F.col("documents")
    moments = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    mean, variance, mean_inverse_n = (round(moment or 0.0, 12) for moment in moments)
    bernoulli_var = mean * (1 - mean)
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if variance <= bernoulli_var * mean_inverse_n:
        return mean, max_strength
    strength = (
        bernoulli_var
        * (1 - mean_inverse_n)
        / (variance - bernoulli_var * mean_inverse_n)
        - 1
    )
    return mean, min(max(strength, min_strength), max_strength)


def _failed_rule_names(rules: Mapping[str, str]) -> Column:
    names = (F.when(F.expr(rule), name) for name, rule in rules.items())
    return F.array_compact(F.array(*names).cast("array<string>"))


def _count_repeated_words(windows: Column) -> Column:
    indexed_windows = F.transform(
        windows, lambda hash_, pos: F.struct(*alias_columns(hash=hash_, at=pos))
    )
    count = let(
        let(F.sort_array(indexed_windows), _find_repeated_window_starts),
        _count_covered_words,
    )
    # Most texts have no repeated windows, so a hash-based distinct check avoids the sort.
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        return window.hash.isin(
            F.get(ordered, index - 1).hash, F.get(ordered, index + 1).hash
        )

    return F.sort_array(F.filter(ordered, has_duplicate).at)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )
