"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Each text is split into windows of `WINDOW` shingles, `STRIDE` apart. Every template window is
indexed with the same LSH bands. A band collision makes the template a candidate, which is then
verified by exact shingle containment in the text around that window.

Only built-in Spark functions are used. Windows are streamed through a join with the small template
index, so only collisions are stored or shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, alias_columns
from ringdesk.llm.columns import (
    digest,
    index_range,
    let,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from ringdesk.llm.license_templates import build_standard_templates
from ringdesk.operators.joins import lookup, sparse_lookup
from ringdesk.sources.scratch import materialize

# Matching ignores case, punctuation and comment markers.
TOKEN_PATTERN = r"\p{javaLetterOrDigit}+"
SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = 6
# A template uses the more selective two-row bands if it needs at most this many of them.
MAX_TWO_ROW_BANDS = 64


def choose_band_params(
    num_shingles: int, containment: float, miss_rate: float
) -> tuple[int, int]:
    """Return (rows per band, band count) for a false negative rate of at most `miss_rate`.

    Consider an occurrence that retains a fraction `containment` of the template's shingles. They
    span a known number of windows, so some window holds at least the average number. This gives a
    lower bound on its Jaccard similarity J with the matching template window, and b bands of r rows
    all fail to collide with probability (1 - J**r)**b.
    """
    num_windows = 1 + math.ceil(max(0, num_shingles - (WINDOW - STRIDE + 1)) / STRIDE)
    min_overlap = math.ceil(round(containment * num_shingles, 9) / num_windows)
    similarity = min_overlap / (WINDOW + min(num_shingles, WINDOW) - min_overlap)
    one_row_bands, two_row_bands = (
        math.ceil(math.log(miss_rate, 1 - similarity**rows)) for rows in (1, 2)
    )
    return (
        (2, two_row_bands) if two_row_bands <= MAX_TWO_ROW_BANDS else (1, one_row_bands)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    containment: float = 0.8,
    miss: float = 1e-5,
    text: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Scan each text in full and add an array column of the license notices found.

    Each match has `first_word`, `last_word`, `license` and `containment`; word offsets are 0-based.
    `templates` holds (license, template text) pairs, with at least three words per template. A
    template matches where one span of text contains at least a fraction `containment` of its
    shingles. Each occurrence is reported separately unless a more complete match overlaps it.
    `miss` is the maximum false negative rate of the LSH lookup.

    Null or empty texts and texts without notices get an empty array. Identical texts get identical
    results, and empty input returns an empty DataFrame. Other columns are preserved, and an
    existing column with the output name is overwritten.
    """
    if not (0 < containment <= 1 and 0 < miss < 1):
        raise ValueError("containment must lie in (0, 1], and miss between 0 and 1")
    templates_df = _tokenize_templates(
        docs.sparkSession, templates or build_standard_templates()
    )
    lsh_index, bands = _build_lsh_index(templates_df, containment, miss)

    texts = docs.select(*alias_columns(digest=digest(text), text=F.col(text)))
    probes = _explode_band_keys(
        texts.select("digest", _tokenize("text").alias("tokens")), STRIDE, bands
    )
    # An occurrence overlapping a window lies within its own length of it. Bucketing merges windows.
    radius = F.col("reach")
    span_start = F.col("start") - F.col("start") % radius - radius
    span = F.struct(
        "template",
        *alias_columns(
            low=F.greatest(span_start, F.lit(0)), high=span_start + 3 * radius
        ),
    )
    candidates = (
        lookup(probes, lsh_index, ["band_key"], "inner")
        .groupBy("digest")
        .agg(F.collect_set(span).alias("stretches"))
    )
    matches = _verify(
        sparse_lookup(texts, candidates, ["digest"]), templates_df, containment
    )
    docs_with_matches = lookup(
        pack_rows(docs, digest=digest(text)), matches, ["digest"]
    )
    return unpack_rows(docs_with_matches, **{output: F.coalesce("matches", F.array())})


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs = F.from_json(F.lit(json.dumps(templates)), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(
        F.posexplode(pairs).alias("template", "pair")
    )
    pair = F.col("pair")
    return materialize(
        pairs_df.select(
            "template", *alias_columns(license=pair[0], tokens=_tokenize(pair[1]))
        )
    )


def _tokenize(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(TOKEN_PATTERN), 0)


def _shingle_count(tokens: ColumnOrName) -> Column:
    return F.size(tokens) - (SHINGLE_WORDS - 1)


def _shingles(tokens: Column, start: Column, end: Column) -> Column:
    """Return the shingles whose start offsets are in [`start`, `end`)."""

    def build_shingle(offset: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset + i] for i in range(SHINGLE_WORDS))
        )

    return F.transform(
        index_range(F.least(end, _shingle_count(tokens)) - start), build_shingle
    )


def _build_lsh_index(
    templates_df: DataFrame, containment: float, miss_rate: float
) -> tuple[DataFrame, range]:
    """Return the templates indexed by `band_key` and the bands used. Bands >= 0 have two rows."""
    shingle_counts = dict(
        templates_df.select("template", _shingle_count("tokens")).collect()
    )
    if min(shingle_counts.values()) < 1:
        raise ValueError(f"each template needs at least {SHINGLE_WORDS} words")
    band_params = {
        idx: choose_band_params(count, containment, miss_rate)
        for idx, count in shingle_counts.items()
    }
    one_row_bands, two_row_bands = (
        max(
            (bands for rows, bands in band_params.values() if rows == rows_per_band),
            default=0,
        )
        for rows_per_band in (1, 2)
    )
    uses_two_rows = F.col("template").isin(
        [idx for idx, (rows, _) in band_params.items() if rows == 2]
    )
    radius = _shingle_count("tokens") + WINDOW
    band_keys = _explode_band_keys(
        templates_df.withColumn("reach", radius),
        1,
        range(-one_row_bands, two_row_bands),
    )
    lsh_index = band_keys.filter(uses_two_rows == (F.col("band") >= 0)).select(
        "band_key", "template", "reach"
    )
    return lsh_index.distinct(), range(-one_row_bands, two_row_bands)


def _explode_band_keys(texts: DataFrame, stride: int, bands: range) -> DataFrame:
    """Explode `tokens` into one row per window and band, with `start`, `band` and `band_key`."""
    other_cols = [name for name in texts.columns if name != "tokens"]
    tokens = F.col("tokens")
    band = F.col("band")
    last_offset = _shingle_count("tokens") - 1

    def hash_shingle(offset: Column) -> Column:
        return F.xxhash64(*(tokens[offset + i] for i in range(SHINGLE_WORDS)))

    def min_hash(row: int) -> Column:
        salt = F.xxhash64(band, F.lit(row))
        return F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(salt)) for name in shingle_hashes)
        )

    # The last window may be short. Padding it with its last shingle leaves its MinHash unchanged.
    shingle_hashes = {
        f"shingle_{i}": hash_shingle(F.least(F.col("start") + i, last_offset))
        for i in range(WINDOW)
    }
    max_start = F.greatest(last_offset - WINDOW + stride, F.lit(0))
    window_starts = F.when(
        last_offset >= 0, F.sequence(F.lit(0), max_start, F.lit(stride))
    )
    band_ids = F.sequence(F.lit(bands[0]), F.lit(bands[-1]))
    band_key = F.xxhash64(min_hash(0), F.when(band >= 0, min_hash(1)))
    return (
        texts.withColumn("start", _explode_after(window_starts, other_cols))
        .select(*other_cols, "start", *alias_columns(**shingle_hashes))
        .withColumn("band", _explode_after(band_ids, list(shingle_hashes)))
        .select(*other_cols, "start", "band", band_key.alias("band_key"))
    )


def _explode_after(values: Column, columns: Sequence[str]) -> Column:
    """Explode `values`, forcing `columns` to be evaluated first.

    Spark codegen defers evaluating a column until its first use, which would otherwise happen once
    per exploded row.
    """
    return F.explode(F.when(F.hash(*columns).cast("double") < math.inf, values))


def _verify(
    candidates: DataFrame, templates_df: DataFrame, containment: float
) -> DataFrame:
    """Verify the candidate spans in `stretches` and return the `matches` for each text."""

    def extract_spans(tokens: Column) -> Column:
        return F.transform(
            "stretches",
            lambda span: span.withField(
                "stretch", _shingles(tokens, span.low, span.high)
            ),
        )

    def get_shingle_id(shingle: Column) -> Column:
        return F.array_position("wanted", shingle).cast("int")

    def build_hit(shingle: Column, offset: Column) -> Column:
        return F.struct(
            *alias_columns(word=F.col("low") + offset, shingle=get_shingle_id(shingle))
        )

    template_shingles = templates_df.withColumn(
        "wanted", _shingles(F.col("tokens"), F.lit(0), F.size("tokens"))
    )
    spans = candidates.select("digest", F.inline(let(_tokenize("text"), extract_spans)))
    # Spans can overlap or split an occurrence, so merge their hits before counting occurrences.
    hits = (
        lookup(
            spans, template_shingles.select("template", "wanted"), ["template"], "inner"
        )
        .withColumn(
            "hits",
            F.filter(F.transform("stretch", build_hit), lambda hit: hit.shingle > 0),
        )
        .select("digest", "template", F.explode("hits").alias("hit"))
        .groupBy("digest", "template")
        .agg(F.sort_array(F.collect_set("hit")).alias("hits"))
    )
    template_cols = alias_columns(
        wording=F.transform("wanted", get_shingle_id),
        size=F.size(F.array_distinct("wanted")),
    )
    match_ratio = F.col("shingles") / F.col("size")
    match = F.struct(
        "first_word",
        "last_word",
        "license",
        match_ratio.alias("containment"),
        "shingles",
    )
    # Group transitively overlapping matches (gaps and islands); only these need to be compared.
    position_window = Window.partitionBy("digest").orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        position_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(
            hits,
            template_shingles.select("template", "license", *template_cols),
            ["template"],
            "inner",
        )
        .select(
            "digest", "license", "size", F.inline(_find_template_matches(containment))
        )
        .withColumn("apart", F.col("first_word") > prev_max_end)
        .withColumn("chain", F.count_if("apart").over(position_window))
        .groupBy("digest", "chain")
        .agg(F.collect_set(match).alias("matches"))
        .select(
            "digest", F.explode(_keep_best_matches(F.col("matches"))).alias("match")
        )
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )


def _find_template_matches(containment: float) -> Column:
    """Find occurrences of a template (`wording`, with `size` distinct shingles) in a text's `hits`.

    Consecutive hits in template order form a run, and a run that meets `containment` is a match.
    Consecutive runs below the threshold are pooled to detect occurrences with reordered or
    repeated parts.
    """
    shingle_ids = F.col("wording")
    empty_hits = F.array().cast("array<struct<word: int, shingle: int>>")
    max_span = 3 * (F.size(shingle_ids) + WINDOW)

    def count_distinct(hits: Column) -> Column:
        return F.size(F.array_distinct(hits.shingle))

    def is_match(hits: Column) -> Column:
        return count_distinct(hits) / F.col("size") >= containment

    def build_state(
        run: Column, position: Column, pool: Column, matches: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                run=run, place=position.cast("int"), pool=pool, copies=matches
            )
        )

    def find_first_match(pool: Column) -> Column:
        def get_span_hits(first_hit: Column) -> Column:
            return F.filter(
                pool, lambda hit: (hit.word - first_hit.word).between(0, max_span - 1)
            )

        return F.get(F.filter(F.transform(pool, get_span_hits), is_match), 0)

    def start_new_run(acc: Column, run: Column, position: Column) -> Column:
        nearby_hits = F.filter(
            acc.pool, lambda hit: F.get(acc.run, 0).word - hit.word < max_span
        )
        pool = F.concat(nearby_hits, acc.run)

        def record_match(hits: Column) -> Column:
            start = F.array_min(hits.word)
            end = F.array_max(hits.word) + (SHINGLE_WORDS - 1)
            match = F.struct(
                *alias_columns(
                    first_word=start, last_word=end, shingles=count_distinct(hits)
                )
            )
            matched_state = build_state(
                run, position, empty_hits, F.concat(acc.copies, F.array(match))
            )
            return F.when(
                hits.isNull(), build_state(run, position, pool, acc.copies)
            ).otherwise(matched_state)

        return let(
            F.when(is_match(acc.run), acc.run).when(
                is_match(pool), find_first_match(pool)
            ),
            record_match,
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        offset = F.array_position(
            F.slice(shingle_ids, acc.place + 1, F.size(shingle_ids)), hit.shingle
        )
        extends_run = (offset > 0) & (hit.word - F.get(acc.run, 0).word < max_span)
        extended_state = build_state(
            F.concat(acc.run, F.array(hit)), acc.place + offset, acc.pool, acc.copies
        )
        return F.when(extends_run, extended_state).otherwise(
            start_new_run(acc, F.array(hit), hit.shingle)
        )

    empty_matches = F.array().cast(
        "array<struct<first_word: int, last_word: int, shingles: int>>"
    )
    initial_state = build_state(empty_hits, F.lit(0), empty_hits, empty_matches)
    return F.aggregate(
        "hits",
        initial_state,
        merge_hit,
        lambda acc: start_new_run(acc, empty_hits, F.lit(0)).copies,
    )


def _keep_best_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring match.

    Related licenses share most of their text, so the most complete match identifies the license.
    """

    def score(match: Column) -> Column:
        return match.shingles * match.containment

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        return overlaps & (score(other) > score(match))

    best_matches = F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: supersedes(other, match)),
    )
    return F.transform(best_matches, lambda match: match.dropFields("shingles"))
