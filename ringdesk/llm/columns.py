"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, as_column, positive_part

# Words are delimited by ASCII whitespace, which is all that Java's \s matches.
WORD_PATTERN = r"\S+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def has_word(text: ColumnOrName) -> Column:
    return text_or_empty(text).rlike(WORD_PATTERN)


def digest(text: ColumnOrName) -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key. Null counts as empty."""
    return F.unhex(F.md5(text_or_empty(text)))


def index_range(count: Column) -> Column:
    """Return [0, ..., `count` - 1]. Unlike `sequence`, it is empty if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark inlines a column's expression into the array lambdas that use it, where it would
    otherwise be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ngram_hashes(values: Column, size: int) -> Column:
    """Return a 64-bit hash of each n-gram of `size` elements, built by doubling the length."""

    def extend_ngrams(hashes: Column, step: int) -> Column:
        count = positive_part(F.size(hashes) - step)
        prefixes = F.slice(hashes, 1, count)
        suffixes = F.slice(hashes, 1 + step, count)
        return F.zip_with(
            prefixes, suffixes, lambda left, right: F.xxhash64(left, right)
        )

    hashes, current_size = F.transform(values, lambda value: F.xxhash64(value)), 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes, current_size = (
            let(hashes, partial(extend_ngrams, step=step)),
            current_size + step,
        )
    return hashes


def pack_rows(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Pack the input into a `row` struct alongside working `columns` to avoid name collisions."""
    working_columns = (
        as_column(column).alias(name) for name, column in columns.items()
    )
    return df.select(F.struct("*").alias("row"), *working_columns)


def unpack_rows(packed: DataFrame, **results: ColumnOrName) -> DataFrame:
    """Restore the input columns of a packed DataFrame, adding or replacing those in `results`."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, as_column(result))
    return packed.select(row.alias("row")).select("row.*")
