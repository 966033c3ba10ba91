"""Different strings within a few edits of each other, by a segment-partition join.

A string cut into `max_edits` + 1 segments keeps one of them whole under `max_edits` edits. Each
segment is indexed under the string's length and its own number. A string probes the indexes of its
own and the next shorter lengths, with just those substrings whose shift leaves enough edits for
what lies on either side (Li et al., "Pass-Join", 2011). Candidates are checked first by their
character counts and then by their distance. Only built-in functions are used.

Keys are hashes, and only the few strings that share one are ever shuffled. A probe meets at most
`CROWD` strings under one segment. A more frequent segment, such as the fixed part of a template,
is divided further by the rarest character pairs of its strings, which loses no pair either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.llm.columns import digest, index_range, ngram_hashes
from ringdesk.llm.edit_distance import characters, edit_distance
from ringdesk.operators.joins import lookup, salted_join, sparse_lookup
from ringdesk.operators.rows import repartition_by_keys
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)

CROWD = 1024

# What a string takes to its meetings. It wants only partners whose `rank` is below its `bound`,
# and is `seeking` under those keys that may hold one.
METADATA_COLUMNS = ("digest", "length", "parity", "rank", "bound", "seeking")


def min_comparable_length(max_edits: int) -> int:
    """The length from which a string has enough pieces for one to survive the edits."""
    return 2 * (max_edits + 1)


def edit_join(strings: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Each close pair of a one-column frame once: digests `one` < `other`, and their `distance`.

    Strings may repeat. Null and strings of under `min_chars` code points pair with nothing.
    """
    postings, texts = _build_inverted_index(strings, max_edits, min_chars)
    unbounded = {"rank": F.lit(0), "bound": F.lit(1), "seeking": F.lit(True)}
    entries = postings.join(texts.drop("text"), "id").withColumns(unbounded)
    return _find_similar_pairs(entries, texts, max_edits).drop("rank")


def find_earliest_matches(
    strings: DataFrame, places: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Each `digest` that `edit_join` would pair with an earlier one, and the least such `place`.

    `places` has the `digest` of every string with one or more of its `place`s, of any ordered type.

    Each string is first compared with the earliest one under each of its keys. After that it only
    meets strings that come before the match it has. So a group whose members are all close to one
    another takes a few comparisons for each member, however large it is.
    """
    postings, texts = _build_inverted_index(strings, max_edits, min_chars)
    ranked = materialize_table(_rank(texts, places))
    followers = materialize_table(
        _pair_with_earliest_entry(postings.join(ranked.drop("place"), "id"))
    )

    follower = F.struct("length", "parity")
    leader = F.col("leader")
    tried = followers.filter(_may_match(follower, leader, max_edits)).select(
        *alias_columns(one=leader.digest, other=F.col("digest"), rank=leader.rank)
    )
    found = materialize(_get_min_match_ranks(_verify(tried, texts, max_edits)))

    entries = lookup(followers, found, ["digest"]).withColumn(
        "bound", F.least("match", "rank")
    )
    entries = entries.withColumn("seeking", leader.rank < F.col("bound"))
    return lookup(
        found.union(
            _get_min_match_ranks(_find_similar_pairs(entries, texts, max_edits))
        )
        .groupBy("digest")
        .agg(F.min("match").alias("rank")),
        ranked.select("rank", "place"),
        ["rank"],
        profile=found.select(F.col("match").alias("rank")),
    ).drop("rank")


def _build_inverted_index(
    strings: DataFrame, max_edits: int, min_chars: int
) -> tuple[DataFrame, DataFrame]:
    """The postings that lead to a candidate, and the different texts that they stand for."""
    if min_chars < min_comparable_length(max_edits):
        raise ValueError(
            f"min_chars must be at least {min_comparable_length(max_edits)}"
        )
    strings = (
        strings.toDF("text")
        .withColumns({"id": F.xxhash64("text"), "length": F.length("text")})
        .filter(F.col("length") >= min_chars)
    )
    postings = materialize(_find_shared_postings(strings, max_edits))
    wanted = sparse_lookup(strings, postings.select("id").distinct(), ["id"]).distinct()
    described = {"digest": digest("text"), "parity": _parity_signature(F.col("text"))}
    return postings, materialize_table(
        repartition_by_keys(wanted, "id").withColumns(described)
    )


def _rank(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Each text's least `place`, and a `rank` that rises with it."""
    return (
        sparse_lookup(places, texts.select("digest"), ["digest"], "left_semi")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
        .join(texts.drop("text"), "digest")
        .orderBy("place", "digest")
        .withColumn("rank", F.monotonically_increasing_id())
    )


def _pair_with_earliest_entry(entries: DataFrame) -> DataFrame:
    """All entries but the earliest of each key, which they get as their `leader`."""
    fields = (
        F.min_by(name, "rank").alias(name)
        for name in ("digest", "length", "parity", "rank")
    )
    leaders = entries.groupBy("key").agg(F.struct(*fields).alias("leader"))
    return lookup(entries, leaders, ["key"], "inner").filter(
        F.col("leader.rank") < F.col("rank")
    )


def _get_min_match_ranks(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("other").alias("digest")).agg(
        F.min("rank").alias("match")
    )


def _find_similar_pairs(
    entries: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    light = entries.filter(~F.col("crowded"))
    candidates = _join_candidates(light, light.filter("indexed"), ["key"], max_edits)
    crowds = materialize(entries.filter("crowded AND seeking").select("key").distinct())
    if get_materialised_bytes(crowds):
        crowded = lookup(entries, crowds, ["key"], "left_semi")
        candidates = candidates.union(
            _join_hot_key_candidates(crowded, texts, max_edits)
        )
    return _verify(candidates, texts, max_edits)


def _verify(candidates: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """The different candidates that are close, with their `distance`. Many may share `one`."""
    ones, others = (
        texts.select("digest", "text").toDF(side, f"{side}_text")
        for side in ("one", "other")
    )
    pairs = materialize(candidates.distinct())
    filled = salted_join(
        pairs.join(others, "other"), ones, ["one"], "inner", profile=pairs
    )
    distance = edit_distance(F.col("one_text"), F.col("other_text"), max_edits)
    # A filter on the distance would be pushed into the join and compute it twice.
    within = F.explode(F.array_compact(F.array(distance)))
    return repartition_by_keys(filled, "one", "other").select(
        *pairs.columns, within.alias("distance")
    )


def _find_shared_postings(strings: DataFrame, max_edits: int) -> DataFrame:
    """The strings under each `key` where a probe finds a segment; those are `indexed`."""
    segments = [_key(max_edits, 0, number, 0) for number in range(max_edits + 1)]
    probes = [
        _key(max_edits, shorter, number, shift)
        for shorter in range(max_edits + 1)
        for number in range(max_edits + 1)
        for shift in range(-number, number + 1)
        if abs(shorter - shift) <= max_edits - number and (shorter or shift)
    ]
    keys = {f"key_{at}": key for at, key in enumerate([*segments, *probes])}
    keyed = materialize_table(strings.select("id", *alias_columns(**keys)).distinct())
    postings = keyed.select(
        "id", F.posexplode(F.array(*keys)).alias("at", "key")
    ).select("id", "key", (F.col("at") < len(segments)).alias("indexed"))
    shared = (
        postings.groupBy("key")
        .agg(*alias_columns(entries=F.count("*"), segments=F.count_if("indexed")))
        .filter((F.col("entries") > 1) & (F.col("segments") > 0))
        .select("key", (F.col("segments") > CROWD).alias("crowded"))
    )
    return sparse_lookup(postings, shared, ["key"])


def _key(max_edits: int, shorter: int, number: int, shift: int) -> Column:
    """The key under which a string with `shorter` fewer characters would index this substring."""
    length = F.col("length") - shorter
    start, end = (
        F.floor(length.cast("bigint") * part / (max_edits + 1)).cast("int")
        for part in (number, number + 1)
    )
    return F.xxhash64(
        length, F.lit(number), F.substr("text", start + (shift + 1), end - start)
    )


def _parity_signature(text: Column) -> Column:
    """For 64 classes of characters, whether the text has an odd number of them."""

    def flip(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(character) % 64)
        )

    one = F.lit(1).cast("bigint")
    return F.aggregate(characters(text), one - one, flip)


def _may_match(one: Column, other: Column, max_edits: int) -> Column:
    """Whether lengths and parities allow it: an insertion flips one bit, any other edit two."""
    flips = F.bit_count(one.parity.bitwiseXOR(other.parity))
    return flips + F.abs(one.length - other.length) <= 2 * max_edits


def _join_candidates(
    probes: DataFrame, index: DataFrame, keys: list[str], max_edits: int
) -> DataFrame:
    """The wanted pairs with equal `keys`: the earlier `one`, the `other` and the former's `rank`.

    A probe that is not `seeking` meets only those of the index that are.
    """
    about = F.struct("rank", "digest", "length", "parity", "bound")
    lanes = F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("seeking"))))
    listed = index.select(*keys, about.alias("found"), lanes.alias("lane"))
    probe, found = F.col("probe"), F.col("found")
    earlier = F.least(probe, found)
    later = F.greatest(probe, found)
    return (
        probes.select(*keys, *alias_columns(probe=about, lane=F.col("seeking")))
        .join(listed.hint("merge"), [*keys, "lane"])
        .filter(_may_match(probe, found, max_edits))
        .filter((probe.rank < found.bound) | (found.rank < probe.bound))
        .filter(probe.digest != found.digest)
        .select(
            *alias_columns(one=earlier.digest, other=later.digest, rank=earlier.rank)
        )
    )


def _join_hot_key_candidates(
    entries: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Candidates under frequent keys, by pieces that are rare among the strings of that key.

    Any `max_edits` + 1 pieces of a string that do not overlap serve as segments. Character pairs
    at even positions never overlap, nor do those at odd ones, so each string takes the rarest
    pairs of the better kind. Whatever still meets often is cut into tiles of `CROWD` by `CROWD`.
    """
    about = ["key", *METADATA_COLUMNS]
    strings = (
        entries.groupBy(*about)
        .agg(F.max("indexed").alias("indexed"))
        .join(texts.select("digest", "text"), "digest")
    )
    pairs = F.posexplode(ngram_hashes(characters(F.col("text")), 2)).alias("at", "pair")
    pieces = materialize(repartition_by_keys(strings, "digest")).select(
        *about, "indexed", pairs
    )
    place = ["key", "at", "pair"]
    shifted = F.explode(F.sequence(F.col("at") - max_edits, F.col("at") + max_edits))

    probed = materialize(pieces.groupBy(*place).agg(F.count("*").alias("probes")))
    nearby = (
        probed.withColumn("at", shifted)
        .groupBy(*place)
        .agg(F.sum("probes").alias("cost"))
    )
    ranked = F.sort_array(F.collect_list(F.struct("cost", "at", "pair")))
    index = materialize(
        lookup(pieces.filter("indexed"), nearby, place, "inner")
        .groupBy(*about, F.col("at") % 2)
        .agg(F.slice(ranked, 1, max_edits + 1).alias("rarest"))
        .filter(F.size("rarest") > max_edits)
        .groupBy(*about)
        .agg(F.min_by("rarest", F.reverse("rarest")).alias("rarest"))
        .select(*about, F.inline("rarest"))
        .withColumn("at", shifted)
    )

    grid = (
        index.groupBy(*place)
        .agg(F.ceil(F.count("*") / CROWD).alias("columns"))
        .join(
            probed.select(*place, F.ceil(F.col("probes") / CROWD).alias("rows")), place
        )
    )
    grid = materialize(grid)

    def tiled(side: DataFrame, own: str, across: str) -> DataFrame:
        return (
            lookup(side, grid, place, "inner")
            .withColumn(own, F.pmod(F.xxhash64("digest"), F.col(own)))
            .withColumn(across, F.explode(index_range(F.col(across))))
        )

    sides = tiled(pieces, "rows", "columns"), tiled(index, "columns", "rows")
    return _join_candidates(*sides, [*place, "rows", "columns"], max_edits)
