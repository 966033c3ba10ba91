from __future__ import annotations

import random
import string
from hashlib import md5
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ringdesk.llm import edit_join
from ringdesk.llm.edit_distance import edit_distance
from ringdesk.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    levenshtein,
    make_random_text,
)
from tests.support import assert_rows_equal, frame


def add_typos(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abé😀"
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("bound", [0, 1, 2, 5, 30])
def test_banded_edit_distance_matches_full_levenshtein(spark, bound):
    rng = random.Random(bound)
    texts = [
        "".join(rng.choices("abé", k=rng.choice([0, 1, 3, 9, 80]))) for _ in range(300)
    ]
    pairs = [
        (text, add_typos(text, rng.randint(0, 2 * bound + 1), rng)) for text in texts
    ]
    pairs_df = frame(spark, [*pairs, (None, "a")], {"one": "string", "other": "string"})
    distances = pairs_df.select(
        edit_distance(F.col("one"), F.col("other"), bound)
    ).toArrow()[0]
    exact_distances = [levenshtein(*pair) for pair in pairs]
    assert distances.to_pylist() == [
        *(d if d <= bound else None for d in exact_distances),
        None,
    ]


@pytest.mark.parametrize("max_edits, crowd", [(1, 1024), (2, 2), (3, 8)])
def test_edit_join_returns_exactly_the_pairs_within_max_edits(
    spark, monkeypatch, max_edits, crowd
):
    monkeypatch.setattr(edit_join, "CROWD", crowd)
    rng = random.Random(max_edits)
    base_texts = [
        "aaaaaaaaaa",
        "abababababab",
        "Posted on 12 May by Ann",
        make_random_text(1, 4),
        "abéabé😀ab",
    ]
    texts = [
        add_typos(base, rng.randint(0, 4), rng)
        for base in base_texts
        for _ in range(45)
    ]
    text_by_hash = {
        md5(text.encode()).digest(): text for text in texts if len(text) >= 8
    }
    expected = [
        (left, right, distance)
        for left, right in combinations(sorted(text_by_hash), 2)
        if abs(len(text_by_hash[left]) - len(text_by_hash[right])) <= max_edits
        and (distance := levenshtein(text_by_hash[left], text_by_hash[right]))
        <= max_edits
    ]
    lines_df = frame(
        spark, [(text,) for text in [*texts, None, ""]], {"line": "string"}
    )
    assert_rows_equal(edit_join.edit_join(lines_df, max_edits, min_chars=8), expected)


@pytest.mark.parametrize("crowd", [4, 1024])
def test_earliest_duplicate_per_line_matches_brute_force(
    spark, monkeypatch, salted, crowd
):
    monkeypatch.setattr(edit_join, "CROWD", crowd)
    rng = random.Random(crowd)
    base_texts = ["aaaaaaaaaaaaaa", "Posted on 12 May by Ann", make_random_text(1, 4)]
    lines = [
        add_typos(base, rng.randint(0, 4), rng)
        for base in base_texts
        for _ in range(60)
    ]
    lines += [f"Entry {rng.randrange(3000)} of the list" for _ in range(60)]
    rng.shuffle(lines)
    expected = [
        (i, [j for j in range(i) if levenshtein(lines[j], line) <= 2][:1])
        for i, line in enumerate(lines)
    ]
    deduplicated_df = remove_repeated_lines(documents(spark, enumerate(lines)))
    assert (
        sorted(map(tuple, deduplicated_df.select("doc_id", "repeats_from").collect()))
        == expected
    )


def test_line_variants_are_not_compared_pairwise(spark, monkeypatch):
    candidate_counts = []
    original_verify = edit_join._verify

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(edit_join, "_verify", verify_spy)
    line = make_random_text("crowd", 12)
    replacements = string.ascii_uppercase + string.digits
    variants = [
        line[:pos] + char + line[pos + 1 :]
        for char in replacements
        for pos in range(len(line))
    ]
    rows = remove_repeated_lines(documents(spark, enumerate(variants))).collect()
    assert all(row.repeats_from == ([0] if row.doc_id else []) for row in rows)
    assert len(rows) == len(variants) and sum(candidate_counts) < 3 * len(variants)


def test_keeps_first_occurrence_and_handles_edge_cases(spark, salted):
    notice = "Subscribe to our newsletter"
    long_line = make_random_text("long", 30_000)
    short_lines = [f"{make_random_text(i, 4)}" for i in range(3000)]
    cases = [
        (
            (3, f"Own line of three\n{notice}\n\nYes.\n"),
            ("Own line of three\n\nYes.\n", [1], [1]),
        ),
        ((1, f"{notice}\n \n \n{notice}"), (f"{notice}\n \n ", [3], [1])),
        ((4, "Subscribe to our newsleter!\nYes.\nYes!"), ("Yes!", [0, 1], [1, 3])),
        # Two edits from a line that is itself removed, and at least three from any line before that.
        ((5, "Subscribe to our newsleter!!!"), ("", [0], [4])),
        ((2, "Subscribe to the newsletter"), ("Subscribe to the newsletter", [], [])),
        ((None, "Own line of three\nNobody's line"), ("Nobody's line", [0], [3])),
        *[((6, "One document, twice"), ("One document, twice", [], []))] * 2,
        ((7, None), (None, [], [])),
        ((8, ""), ("", [], [])),
        (
            (9, "\n".join([long_line, *short_lines])),
            ("\n".join([long_line, *short_lines]), [], []),
        ),
        (
            (10, "\n".join([f"X{long_line[:-1]}", *short_lines])),
            ("", list(range(3001)), [9]),
        ),
    ]
    docs = documents(spark, [row for row, _ in cases]).withColumn(
        "removed_lines", F.lit("old")
    )
    rows = remove_repeated_lines(docs).collect()
    actual = [
        (row.doc_id, row.text, row.removed_lines, row.repeats_from) for row in rows
    ]
    assert_rows_equal(actual, [(row[0], *expected) for row, expected in cases])
    assert_extra_columns_preserved(rows)


def test_rejects_min_chars_too_small_for_max_edits(spark):
    with pytest.raises(ValueError, match="min_chars"):
        remove_repeated_lines(documents(spark, []), max_edits=5)
