"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
# Column names that the operators use internally, to test for name collisions.
COLLIDING_COLUMNS = """row key digest node component group block document origin draw copy removed statistics
    has_word matches host weight _salt _salts _key_hash _other_digest odd.name""".split()


def make_random_text(seed, num_words: int) -> str:
    """Generate `num_words` random words. Different seeds are unlikely to produce the same words."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) tuples and add the `COLLIDING_COLUMNS`."""
    docs = frame(spark, [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA)
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_extra_columns_preserved(rows) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
