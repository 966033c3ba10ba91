from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ringdesk.llm import pieces, queries
from tests.llm.corpus import assert_extra_columns_preserved, documents, make_random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces\tand\r\nbreaks \n",
    "a literal \N{LOWER ONE EIGHTH BLOCK} mark, <s>, </s>, <unk> and <0x41>",
    "ﬁ ① é é \x00 ﻿ � 梦の中で 😀\U0010ffff",
    "a" * 5000,
    make_random_text(1, 100_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(queries.piece_model_path())


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no key"), (None, "no key")]
    )
    rows = pieces.decode(
        pieces.encode(docs, vocabulary), vocabulary, output="back"
    ).collect()
    assert [row.back for row in rows] == [row.text for row in rows]
    assert [row.piece_ids for row in rows[:2]] == [None, []]
    assert rows[-1].piece_ids == rows[-2].piece_ids
    assert_extra_columns_preserved(rows)


def test_fused_encode_decode_uses_single_python_eval(spark, vocabulary):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    fused_df = pieces.encode(docs, vocabulary, decoded="back")
    assert (
        fused_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )
    two_step_df = pieces.decode(
        pieces.encode(docs, vocabulary), vocabulary, output="back"
    )
    assert fused_df.collect() == two_step_df.collect()


def test_sentencepiece_decodes_ids_to_original_text(spark, vocabulary):
    model = SentencePieceProcessor(model_file=queries.piece_model_path())
    docs = documents(spark, enumerate([make_random_text(2, 200), "Grüße,\n世界 ①"]))
    for row in pieces.encode(docs, vocabulary).collect():
        assert model.decode(row.piece_ids) == row.text


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(
        spark, [(doc_id, make_random_text(doc_id % 2, 60)) for doc_id in range(20)]
    )

    def sample_piece_ids(df, **options):
        encoded_df = pieces.encode(df, vocabulary, **options)
        return {
            doc_id: tuple(ids)
            for doc_id, ids in encoded_df.select("doc_id", "piece_ids").collect()
        }

    baseline = sample_piece_ids(docs.coalesce(1))
    assert baseline == sample_piece_ids(docs.repartition(3))
    assert len({*baseline.values(), *sample_piece_ids(docs, seed=1).values()}) == 40


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_match_exact_distribution(spark, vocabulary, alpha):
    piece_to_id = {
        vocabulary.surfaces[piece_id]: int(piece_id)
        for piece_id in vocabulary.trie_pieces
        if piece_id >= 0
    }

    def iter_segmentations(suffix: bytes):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if suffix[:end] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:end]], *tail)
                    for tail in iter_segmentations(suffix[end:])
                )

    weights = {
        ids: math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
        for ids in iter_segmentations(" thé in".encode())
    }
    num_samples = 30_000
    docs = spark.range(num_samples, numPartitions=1).selectExpr(
        "id AS doc_id", "'thé in' AS text"
    )
    encoded = pieces.encode(docs, vocabulary, alpha=alpha).toArrow()["piece_ids"]
    observed_counts = Counter(map(tuple, encoded.to_pylist()))
    assert observed_counts.keys() <= weights.keys() and len(weights) > 10
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 1


def sample_batch(vocabulary, texts, max_run=2**14) -> pa.Array:
    seeds = np.arange(len(texts), dtype=np.uint64)
    return pieces._sample_segmentations(
        vocabulary, 0.5, max_run, pa.array(texts, pa.string()), seeds
    )


def test_chunking_limits_peak_memory_without_changing_samples(vocabulary, monkeypatch):
    def sample_with_peak_memory(chunk_bytes: int) -> tuple[pa.Array, int]:
        monkeypatch.setattr(pieces, "SLAB_BYTES", chunk_bytes)
        tracemalloc.start()
        try:
            return (
                sample_batch(vocabulary, EDGE_CASE_TEXTS),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (unchunked, unchunked_peak), (chunked, chunked_peak) = sample_with_peak_memory(
        2**30
    ), sample_with_peak_memory(2**15)
    assert chunked == unchunked and chunked_peak < unchunked_peak / 4
    assert sample_batch(vocabulary, [None, ""]).to_pylist() == [None, []]


def test_long_runs_split_at_character_boundaries_and_round_trip(vocabulary):
    runs = ["-" * 300_000, "x" + "\N{EM DASH}" * 5000]
    sampled = sample_batch(vocabulary, runs, max_run=100).to_pylist()
    for text, ids in zip(runs, sampled):
        assert (
            b"".join(vocabulary.surfaces[piece_id] for piece_id in ids).decode() == text
        )
        assert (
            set(ids).isdisjoint(vocabulary.byte_ids.tolist())
            and len(ids) < len(text) / 2
        )
    assert (
        sample_batch(vocabulary, ["other", runs[1]], max_run=100)[1].as_py()
        == sampled[1]
    )


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_ids[0xE2])
    rows = [([1, 2],), ([0, None, -1, 10**6],), ([lead_byte_id],)]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "piece_ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == ["", "�" * 4, "�"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert queries.encode_and_check(documents(spark, []), vocabulary).collect() == []
