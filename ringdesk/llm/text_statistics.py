"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName
from ringdesk.llm.arrays import distinct, hash_shingles, hash_words
from ringdesk.llm.columns import text_or_empty

# Character classes, each reported as a fraction of the text's bytes.
CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "n_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
    "byte_entropy",
    *CHARACTER_CLASSES,
)
SENTENCE_TERMINATORS = tuple(mark.encode() for mark in '.!?"。！？')


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct with a finite double for each of `STATISTICS`, all 0 if there are no words."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        stats_matrix = np.zeros((len(STATISTICS), len(texts)))
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        for row, word_hashes in enumerate(hash_words(texts)):
            if len(word_hashes):
                row_stats = _compute_statistics(text_bytes[row], word_hashes)
                stats_matrix[:, row] = [row_stats[name] for name in STATISTICS]
        return pa.StructArray.from_arrays(list(stats_matrix), STATISTICS)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each field accessed.
    return compute_batch_statistics.asNondeterministic()(text_or_empty(text))


def _compute_statistics(text: bytes, word_hashes: np.ndarray) -> dict[str, float]:
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    _, word_counts = np.unique(word_hashes, return_counts=True)
    trigrams = hash_shingles(word_hashes, 3)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    freq_by_byte = byte_freqs.tolist()
    return {
        "n_words": len(word_hashes),
        "bytes_per_word": len(text) / len(word_hashes),
        "words_per_line": len(word_hashes) / len(lines),
        "distinct_word_share": len(word_counts) / len(word_hashes),
        "top_word_share": word_counts.max() / len(word_hashes),
        "doubled_word_share": np.count_nonzero(word_hashes[1:] == word_hashes[:-1])
        / len(word_hashes),
        "repeated_trigram_share": 1 - len(distinct(trigrams)) / len(trigrams),
        "repeated_line_share": 1 - len(set(lines)) / len(lines),
        "finished_line_share": sum(
            line.endswith(SENTENCE_TERMINATORS) for line in lines
        )
        / len(lines),
        "byte_entropy": -(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        **{
            name: sum(freq_by_byte[byte] for byte in characters.encode())
            for name, characters in CHARACTER_CLASSES.items()
        },
    }
