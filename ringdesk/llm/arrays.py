"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    Intermediate arrays for a text batch can be tens of times larger than the batch itself.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's 64-bit word hashes in order, after ASCII lowercasing."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[token_ids]
    word_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return np.split(hashes[token_ids[is_word]], word_offsets[1:])[:-1]


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each `size`-word shingle. Shorter input yields one shingle; empty input yields none."""
    size = max(1, min(size, len(word_hashes)))
    n_shingles = len(word_hashes) - size + 1
    combined = word_hashes[:n_shingles]
    for offset in range(1, size):
        combined = combined * GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
    return splitmix64(combined).view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
