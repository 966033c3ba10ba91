"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A segmentation is sampled with probability proportional to the product of its pieces' probabilities,
each raised to the power `alpha` (Kudo, "Subword Regularization", 2018). A forward pass over the
lattice of pieces sums all paths to each position; a backward pass then samples one piece at a
time. For a given seed, the random numbers depend only on the row's key and the position in its
text, so results are deterministic across batches, partitions and task retries.

Encoding and decoding both map over Arrow batches without a shuffle. The lattice is built for one
chunk of text at a time, so its memory usage does not grow with document length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ringdesk.functions.columns import ColumnOrName
from ringdesk.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    limit_arrow_batch_bytes,
    flatten_bytes,
    lengths_to_offsets,
    splitmix64,
)
from ringdesk.llm.columns import pack_rows, unpack_rows

# The symbol that represents a space in SentencePiece models.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# A lattice uses up to a few hundred bytes per byte of text. Chunk size never affects the result.
SLAB_BYTES = 2**18
MAX_UTF8_CHAR_BYTES = 4


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by id, with a byte trie of the pieces that can match text."""

    surfaces: list[bytes]
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    # Dummy prefix prepended to the text so that the first word is tokenized like any other.
    prefix: str
    # Node n > 0 is reached by the transition `256 * parent + byte` at index n - 1.
    trie_steps: np.ndarray
    # The id of the piece that ends at each node, or -1.
    trie_pieces: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece model file. Byte fallback is required for lossless decoding.

    A unigram model stores log probabilities. A BPE model only ranks its pieces, so they are given
    probabilities in inverse proportion to their rank, as in Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{path} has no byte fallback, so encoding with it would lose text"
        )

    surfaces = [
        REPLACEMENT_BYTES if model.is_unknown(piece_id) else b"" for piece_id in ids
    ]
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_unused,
        model.is_byte,
    )
    transitions = {}
    node_pieces = {}
    is_character = np.zeros(len(ids), bool)
    for piece_id in ids:
        if not any(check(piece_id) for check in special_checks):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            surfaces[piece_id], is_character[piece_id], node = (
                piece.encode(),
                len(piece) == 1,
                0,
            )
            for byte in surfaces[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_pieces[node] = piece_id
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / pd.Series(scores).rank(ascending=False, method="first").to_numpy()
        scores = np.log(weights / weights.sum())
    return Vocabulary(
        surfaces=surfaces,
        log_probabilities=scores,
        is_character=is_character,
        byte_ids=np.array(byte_ids, np.int32),
        prefix=" " if model.normalize("a").startswith(SPACE_MARK) else "",
        trie_steps=np.fromiter(transitions, np.int64),
        trie_pieces=np.array(
            [node_pieces.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        ),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    max_run: int = 2**14,
    key: ColumnOrName = "doc_id",
    text: str = "text",
    output: str = "piece_ids",
    decoded: str | None = None,
) -> DataFrame:
    """Add a column with the piece ids of one sampled segmentation of each full text.

    With `alpha` 0 all segmentations are equally likely; larger values favour the most probable one.
    A different `seed`, such as the epoch number, gives different samples. A run that pieces can
    cross at every position, such as a very long line of dashes, gets a forced piece boundary about
    every `max_run` bytes, and is sampled exactly given those boundaries. `decoded` names an optional
    column for the result of `decode` on the ids, computed in the same Python worker.

    Text is not normalised, and out-of-vocabulary characters fall back to byte pieces. Null text
    returns null and empty text returns no ids. Null keys are valid; rows with the same key and text
    get the same ids. Empty input returns an empty DataFrame. Other columns are preserved, and any
    with the same name as an output column is overwritten.
    """
    if max_run < MAX_UTF8_CHAR_BYTES:
        raise ValueError(f"max_run must be at least {MAX_UTF8_CHAR_BYTES}")

    @F.arrow_udf("struct<ids: array<int>, spelled: binary>")
    def encode_udf(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids = _sample_segmentations(
            vocabulary, alpha, max_run, texts, seeds.to_numpy().view(np.uint64)
        )
        decoded_bytes = (
            _decode_to_bytes(surfaces, ids)
            if decoded
            else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded_bytes], ["ids", "spelled"])

    limit_arrow_batch_bytes(docs.sparkSession)
    surfaces = _build_decode_table(vocabulary)
    text_col = F.col(text).cast("string")
    prefixed = F.when(
        text_col != "", F.concat(F.lit(vocabulary.prefix), text_col)
    ).otherwise(text_col)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each column reference.
    sampled = encode_udf.asNondeterministic()(prefixed, F.xxhash64(F.lit(seed), key))
    output_columns = {output: F.col("sampled.ids")}
    if decoded:
        output_columns[decoded] = _bytes_to_text(F.col("sampled.spelled"), vocabulary)
    return unpack_rows(pack_rows(docs, sampled=sampled), **output_columns)


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Add a column with the decoded text of each id list. Ids from `encode` round-trip exactly.

    A null list returns null, and control pieces are skipped. Null or unknown ids and invalid UTF-8
    decode to U+FFFD. Empty input returns an empty DataFrame. Other columns are preserved, and an
    existing `output` column is overwritten.
    """

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_to_bytes(surfaces, id_lists)

    limit_arrow_batch_bytes(rows.sparkSession)
    surfaces = _build_decode_table(vocabulary)
    decoded = rows.withColumn(
        output, decode_udf.asNondeterministic()(F.col(ids).cast("array<int>"))
    )
    return decoded.withColumn(output, _bytes_to_text(F.col(output), vocabulary))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Return the bytes of each piece by id, followed by a fallback entry for unknown ids."""
    return pa.array([*vocabulary.surfaces, REPLACEMENT_BYTES], pa.large_binary())


def _bytes_to_text(decoded_bytes: Column, vocabulary: Vocabulary) -> Column:
    """Strip the model's prefix from the decoded bytes and convert them to a valid UTF-8 string."""
    prefix = vocabulary.prefix.encode()
    start = F.when(
        F.substring(decoded_bytes, 1, len(prefix)) == prefix, len(prefix) + 1
    ).otherwise(1)
    return F.make_valid_utf8(F.substr(decoded_bytes, start).cast("string"))


@dataclass(frozen=True)
class _Lattice:
    """The pieces matched in a set of byte spans, grouped by the position of their last byte."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    # The position before each piece; -1 at the start of a span.
    before: np.ndarray
    # Each piece's probability among those with the same end position, over all preceding paths.
    share: np.ndarray


def _sample_segmentations(
    vocabulary: Vocabulary,
    alpha: float,
    max_run: int,
    texts: pa.Array,
    seeds: np.ndarray,
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    boundaries = _split_long_spans(
        data, _find_span_boundaries(vocabulary, data, offsets), max_run
    )
    base_states = seeds - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    sampled_ids = np.empty(len(data), np.int32)
    chunk_indices = np.unique(
        np.searchsorted(boundaries, [*range(0, len(data), SLAB_BYTES), len(data)])
    )
    for first, last in pairwise(chunk_indices):
        span_offsets = boundaries[first : last + 1]
        start = boundaries[first]
        end = boundaries[last]
        row_indices = np.searchsorted(offsets, span_offsets[:-1], "right") - 1
        rng_states = (
            base_states[row_indices] + span_offsets[:1].view(np.uint64) * GOLDEN_GAMMA
        )
        sampled_ids[start:end] = _sample_spans(
            vocabulary, alpha, data[start:end], span_offsets - start, rng_states
        )
    piece_ends = np.flatnonzero(sampled_ids >= 0)
    list_offsets = pa.array(np.searchsorted(piece_ends, offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, sampled_ids[piece_ends], mask=texts.is_null()
    )


def _sample_spans(
    vocabulary: Vocabulary,
    alpha: float,
    data: np.ndarray,
    boundaries: np.ndarray,
    rng_states: np.ndarray,
) -> np.ndarray:
    """Return the sampled piece id ending at each byte, or -1. Takes one RNG state per span."""
    # Most spans are words, so dictionary-encode them to build one lattice per distinct word.
    spans = to_binary_array(data, boundaries).dictionary_encode()
    span_data, span_offsets = flatten_bytes(spans.dictionary)
    lattice = _filter_forward(vocabulary, alpha, span_data, span_offsets)

    sampled_ids = np.full(len(data), -1, np.int32)
    pos = boundaries[1:] - 1
    node = span_offsets[1:][spans.indices.to_numpy()] - 1
    while len(pos):
        edge = _sample_lattice_edges(
            lattice,
            node,
            splitmix64(rng_states + pos.view(np.uint64) * GOLDEN_GAMMA) / 2.0**64,
        )
        sampled_ids[pos] = lattice.piece[edge]
        node = lattice.before[edge]
        active = np.flatnonzero(node >= 0)
        pos = (pos - lattice.length[edge])[active]
        node = node[active]
        rng_states = rng_states[active]
    return sampled_ids


def _find_span_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return positions that no piece can cross. Spans between them are segmented independently."""
    parents, bytes_ = np.divmod(vocabulary.trie_steps, 256)
    separable = np.ones(256 * 256, bool)
    separable[(256 * bytes_[parents - 1] + bytes_)[parents > 0]] = False
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separable[data[:-1].astype(np.uint16) * 256 + data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _split_long_spans(
    data: np.ndarray, boundaries: np.ndarray, max_run: int
) -> np.ndarray:
    """Add character-aligned boundaries to split spans longer than `max_run` bytes."""
    long_spans = np.flatnonzero(np.diff(boundaries) > max_run)
    if not len(long_spans):
        return boundaries
    splits = np.concatenate(
        [
            np.arange(boundaries[i] + max_run, boundaries[i + 1], max_run)
            for i in long_spans
        ]
    )
    for _ in range(MAX_UTF8_CHAR_BYTES - 1):
        # UTF-8 continuation bytes start with the bits 10.
        splits -= data[splits] >> 6 == 0b10
    return np.insert(boundaries, np.searchsorted(boundaries, splits), splits)


def _match_pieces(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return the start, length and id of each match that fits in `remaining_bytes` at its start."""
    trie = pd.Index(vocabulary.trie_steps)
    matches = []
    is_covered = np.zeros(len(data), bool)
    start = np.arange(len(data))
    node = np.zeros(len(data), np.int64)
    length = 0
    while len(start):
        node = trie.get_indexer(256 * node + data[start + length]) + 1
        length += 1
        piece = vocabulary.trie_pieces[node]
        match_starts = start[piece >= 0]
        piece = piece[piece >= 0]
        matches.append(
            (match_starts, np.full(len(match_starts), length, np.int16), piece)
        )
        is_covered[
            match_starts[vocabulary.is_character[piece], None] + np.arange(length)
        ] = True
        active = np.flatnonzero((node > 0) & (remaining_bytes[start] > length))
        start, node = start[active], node[active]
    uncovered = np.flatnonzero(~is_covered)
    matches.append(
        (
            uncovered,
            np.ones(len(uncovered), np.int16),
            vocabulary.byte_ids[data[uncovered]],
        )
    )
    return [np.concatenate(part) for part in zip(*matches)]


def _filter_forward(
    vocabulary: Vocabulary, alpha: float, data: np.ndarray, offsets: np.ndarray
) -> _Lattice:
    """Sum the weights of all paths to each position, vectorized across spans."""
    sizes = np.diff(offsets)
    depth = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    start, length, piece = _match_pieces(
        vocabulary, data, np.repeat(sizes, sizes) - depth
    )
    end_pos = start + length - 1
    order = np.argsort(depth[end_pos] * len(data) + end_pos, kind="stable")
    start = start[order]
    length = length[order]
    piece = piece[order]
    end_pos = end_pos[order]
    prev_pos = np.where(depth[start] > 0, start - 1, -1)
    log_weight = alpha * vocabulary.log_probabilities[piece]

    edge_offsets = np.flatnonzero(np.diff(end_pos, prepend=-1, append=-1))
    nodes = end_pos[edge_offsets[:-1]]
    level_offsets = np.flatnonzero(np.diff(depth[nodes], prepend=-1, append=-1))
    # The extra entry, read at index -1, is the log weight of the empty path.
    log_total = np.zeros(len(data) + 1)
    for low, high in pairwise(level_offsets):
        edges = slice(edge_offsets[low], edge_offsets[high])
        path_scores = log_total[prev_pos[edges]] + log_weight[edges]
        log_total[nodes[low:high]] = np.logaddexp.reduceat(
            path_scores, edge_offsets[low:high] - edges.start
        )

    edge_probs = np.exp(log_total[prev_pos] + log_weight - log_total[end_pos])
    # The last piece of each group absorbs any rounding error.
    edge_probs[edge_offsets[1:] - 1] = np.inf
    first_edge = np.zeros(len(data), np.int64)
    first_edge[nodes] = edge_offsets[:-1]
    return _Lattice(first_edge, piece, length, prev_pos, edge_probs)


def _sample_lattice_edges(
    lattice: _Lattice, nodes: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample an incoming edge for each node by inverse transform sampling."""
    edge = lattice.first_edge[nodes]
    residual = uniform - lattice.share[edge]
    active = np.flatnonzero(residual >= 0)
    while len(active):
        edge[active] += 1
        residual[active] -= lattice.share[edge[active]]
        active = active[residual[active] >= 0]
    return edge


def _decode_to_bytes(surfaces: pa.Array, id_lists: pa.Array) -> pa.Array:
    unknown_id = len(surfaces) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, offsets = flatten_bytes(
        surfaces.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = to_binary_array(data, offsets[lengths_to_offsets(counts)]).cast(pa.binary())
    return pc.if_else(id_lists.is_valid(), texts, None)
