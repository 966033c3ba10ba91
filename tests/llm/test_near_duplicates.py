from __future__ import annotations

import random
from itertools import combinations

import pytest

from ringdesk.llm import near_duplicates
from ringdesk.llm.bottom_k import SimilarityConfig
from ringdesk.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    label_connected_components,
    documents,
    make_random_text,
)
from tests.support import assert_rows_equal

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def shingles(text: str, size: int) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def apply_word_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text(rng.random(), 1)
    return " ".join(words)


def find_duplicates_brute_force(texts: list[str]) -> list[tuple]:
    shingle_sets = [shingles(text, 3) for text in texts]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 85 * len(shingle_sets[i] | shingle_sets[j])
    ]
    labels = label_connected_components(len(texts), edges)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def test_groups_match_brute_force_when_clusters_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    rng = random.Random(0)
    chain_words = make_random_text("chain", 400).split()
    texts = [
        apply_word_edits(make_random_text("crowd", 160), rng.randint(1, 4), rng)
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{make_random_text('passage', 80)} {make_random_text(i, i % 30)}"
        for i in range(80)
    ]
    texts += [
        apply_word_edits(make_random_text(i // 2, 60), i % 2, rng)
        for i in range(200, 260)
    ]
    # Jaccard similarities of 17/20 (exactly at the threshold) and 16/20 (below it).
    texts += [
        make_random_text("at", 22),
        make_random_text("at", 19),
        make_random_text("below", 22),
        make_random_text("below", 18),
    ]
    rng.shuffle(texts)

    expected = find_duplicates_brute_force(texts)
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY
        ),
        expected,
    )


def test_groups_match_brute_force_when_texts_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 500)
    # Synthetic texts, each with a near-duplicate that differs by one word.
    rng, texts = random.Random(0), [make_random_text(i, 200) for i in range(24)]
    texts += [apply_word_edits(text, 1, rng) for text in texts]

    expected = find_duplicates_brute_force(texts)
    assert sum(is_representative for *_, is_representative in expected) == 24
    assert_rows_equal(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY
        ),
        expected,
    )


def test_grouping_handles_edge_cases(spark, salted):
    long_text = make_random_text("long", 60_000)
    cases = [
        ((1, None), (0, 1, True)),
        ((2, " \t\n"), (0, 2, True)),
        ((3, " \t\n"), (0, 3, True)),
        ((4, "Two WORDS"), (1, 4, True)),
        ((5, "\x0btwo\x0c words\r\n"), (1, 4, False)),
        ((None, "two words"), (1, 4, False)),
        ((6, "two words"), (1, 6, True)),
        ((7, "École"), (1, 7, True)),
        ((7, "école"), (1, 7, True)),
        ((None, "nobody's text"), (1, None, True)),
        *[((8, long_text), (59_998, 8, True))] * 2,
        ((9, f"{long_text} more"), (59_999, 8, False)),
        ((10, f"{long_text[:200_000]} {make_random_text('other', 30_000)}"), None),
    ]
    last_row = cases[-1][0]
    cases[-1] = (last_row, (len(shingles(last_row[1], 3)), 10, True))
    groups_df = find_near_duplicate_groups(
        documents(spark, [row for row, _ in cases]), TRIGRAM_SIMILARITY
    )
    assert_rows_equal(groups_df, [(row[0], *expected) for row, expected in cases])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = make_random_text(1, 200)
    other_text = make_random_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} end"),
        (7, text),
        (None, other_text),
        (None, other_text),
    ]
    docs = documents(
        spark, [*rows, (8, make_random_text(3, 50)), (9, None), (9, None), (10, "")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = deduplicated_df.collect()
    assert_rows_equal(
        [(row.doc_id,) for row in rows], [(5,), (8,), (9,), (9,), (10,), (None,)]
    )
    assert_extra_columns_preserved(rows)


def test_min_sketch_overlap_allows_for_sampling_error():
    assert TRIGRAM_SIMILARITY.least_shared() == 39
    assert SimilarityConfig(threshold=1.0).least_shared() <= 64
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
