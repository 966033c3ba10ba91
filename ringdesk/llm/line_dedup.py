"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Only built-in Spark functions are used. Lines are grouped by digest with map-side aggregation, so
even a line found in a third of all documents causes no skew. Variants of a line are compared with
the earliest variant rather than pairwise. Each document is joined with the line numbers to remove
and edited directly; texts are never reassembled from shuffled lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.llm.columns import (
    digest,
    has_word,
    index_range,
    let,
    pack_rows,
    unpack_rows,
)
from ringdesk.llm.edit_join import find_earliest_matches
from ringdesk.operators.joins import lookup, sparse_lookup
from ringdesk.sources.scratch import materialize_table


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    min_chars: int = 10,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that equal an earlier line or are within edit distance `max_edits` of one.

    Texts are split on line feeds, and lines are ordered by `key`, then by position. An earlier line
    counts as a match even if it is also removed. Lines shorter than `min_chars` code points require
    an exact match, since a few edits could turn them into any other short line. Lines without a
    word are always kept.

    Every row is returned with its deduplicated `text`, the 0-based line numbers in `removed_lines`,
    and the keys of the rows holding their earliest matches in `repeats_from`. Null and empty texts
    are unchanged. Null keys sort last, and a hash of the text breaks ties between equal keys. Rows
    with the same key and text are treated as one document and get the same result. Lines are
    compared in full regardless of length. Empty input returns an empty DataFrame. Other columns are
    preserved, and existing columns with an output name are overwritten.
    """
    content = F.col(text).cast("string")
    document_key = F.struct(
        *alias_columns(
            unnamed=F.col(key).isNull(), key=F.col(key), content=F.xxhash64(content)
        )
    )
    split_docs = docs.select(
        *alias_columns(document=document_key, lines=F.split(content, "\n"))
    )
    occurrences = materialize_table(_get_line_occurrences(split_docs))
    lines = split_docs.select(F.explode_outer("lines").alias("line")).filter(
        has_word("line")
    )
    fuzzy_matches = find_earliest_matches(lines, occurrences, max_edits, min_chars)

    removals = (
        sparse_lookup(
            occurrences, _find_first_occurrences(occurrences, fuzzy_matches), ["digest"]
        )
        .filter(F.col("earliest") < F.col("place"))
        .groupBy("place.document")
        .agg(
            F.sort_array(F.collect_set("place.number")).alias("removed"),
            F.sort_array(F.collect_set("earliest.document.key")).alias("origins"),
        )
    )
    docs_with_removals = lookup(
        pack_rows(docs, document=document_key), removals, ["document"]
    )
    original_text = F.col("row")[text].cast("string")
    deduped_text = let(F.split(original_text, "\n"), _join_retained_lines)
    return unpack_rows(
        docs_with_removals,
        **{
            text: F.when(F.col("removed").isNull(), original_text).otherwise(
                deduped_text
            )
        },
        removed_lines=F.coalesce("removed", F.array()),
        repeats_from=F.coalesce("origins", F.array()),
    )


def _get_line_occurrences(split_docs: DataFrame) -> DataFrame:
    """Return the `digest` and position (`place`) of each line that contains a word."""

    def build_occurrences(document_key: Column) -> Column:
        def build_occurrence(line: Column, line_number: Column) -> Column:
            position = F.struct(
                *alias_columns(document=document_key, number=line_number)
            )
            return F.when(
                has_word(line),
                F.struct(*alias_columns(digest=digest(line), place=position)),
            )

        return F.array_compact(F.transform("lines", build_occurrence))

    # Selecting `document` alongside an explode would make Spark rehash the full text for each line.
    return split_docs.select(F.inline(let(F.col("document"), build_occurrences)))


def _find_first_occurrences(
    occurrences: DataFrame, fuzzy_matches: DataFrame
) -> DataFrame:
    """Return the `earliest` position of each line or its near-duplicates, omitting unique lines."""
    line_stats = occurrences.groupBy("digest").agg(
        *alias_columns(place=F.min("place"), uses=F.count("*"))
    )
    exact_matches = line_stats.filter(F.col("uses") > 1).drop("uses")
    return (
        exact_matches.unionByName(fuzzy_matches)
        .groupBy("digest")
        .agg(F.min("place").alias("earliest"))
    )


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = F.array_except(index_range(F.size(lines)), F.col("removed"))
    return F.concat_ws("\n", F.transform(retained_indices, lambda i: lines[i]))
