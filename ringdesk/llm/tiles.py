"""Compare groups of any size pairwise in bounded-size tiles, and label connected components.

Group members are hash-partitioned into blocks. A tile is a pair of blocks stored in one row, so a
very large group splits into many small units of work and member pairs are never exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, as_column, alias_columns
from ringdesk.llm.columns import index_range
from ringdesk.operators.joins import lookup


def assign_blocks(members: DataFrame, share: Column) -> DataFrame:
    """Assign each `node` a `block` in its `group`. `share` is the fraction of a block it occupies.

    `group` becomes a struct of `members`, `blocks` and `id`, so larger groups sort later.
    """
    num_blocks = F.least(F.ceil(F.sum(share)), F.count("*")).cast("int")
    group_info = F.struct(
        *alias_columns(members=F.count("*"), blocks=num_blocks, id=F.col("group"))
    )
    return (
        lookup(
            members,
            members.groupBy("group").agg(group_info.alias("described")),
            ["group"],
        )
        .withColumn("group", F.col("described"))
        .withColumn("block", hash_block_key("group", "node"))
        .drop("described")
    )


def block_key(group: ColumnOrName, number: Column) -> Column:
    return F.struct(*alias_columns(group=as_column(group), number=number.cast("int")))


def hash_block_key(group: ColumnOrName, member: ColumnOrName) -> Column:
    return block_key(group, F.pmod(F.xxhash64(member), as_column(group).blocks))


def find_candidate_group_pairs(group_lists: DataFrame) -> DataFrame:
    """Return group pairs (`one` < `other`) that share a `list`, given distinct (group, list) rows."""
    left_df, right_df = (
        group_lists.withColumnRenamed("group", side) for side in ("one", "other")
    )
    pairs = left_df.join(right_df.hint("merge"), "list").filter(
        F.col("one") < F.col("other")
    )
    return pairs.select("one", "other").distinct()


def generate_block_pairs(pairs: DataFrame) -> DataFrame:
    """Pair every block of `one` with every block of `other`, emitting within-group pairs once."""
    for side in ("one", "other"):
        exploded = pairs.withColumn(
            "number", F.explode(index_range(F.col(side).blocks))
        )
        pairs = exploded.withColumn(side, block_key(side, F.col("number"))).drop(
            "number"
        )
    return pairs.filter(F.col("one") <= F.col("other"))


def fill_tiles(tiles: DataFrame, members: DataFrame, *fields: str) -> DataFrame:
    """Collect the `fields` of each tile's members into the arrays `ones` and `others`.

    `others` is empty when a block is paired with itself. Only `ones` is shuffled once per tile, so
    put blocks that are large or appear in many tiles on the `other` side.
    """
    blocks = (
        members.groupBy("block").agg(F.collect_list(F.struct(*fields))).hint("merge")
    )
    for side in ("one", "other"):
        tiles = tiles.join(blocks.toDF(side, f"{side}s"), side)
    other_members = F.when(F.col("one") != F.col("other"), F.col("others")).otherwise(
        F.array()
    )
    return tiles.select("ones", other_members.alias("others"))


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`. An isolated node forms its own component."""
    labelled = lookup(nodes, components, ["node"])
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_component_stats(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component`, `component_id` (minimum `first_id`) and `component_rows` (total rows)."""
    component_stats = (
        lookup(
            nodes.select("node", "first_id", "copies"), components, ["node"], "inner"
        )
        .groupBy("component")
        .agg(
            *alias_columns(
                component_id=F.min("first_id"), component_rows=F.sum("copies")
            )
        )
    )
    return lookup(
        with_component(nodes, components), component_stats, ["component"]
    ).withColumns(
        {
            "component_id": F.coalesce("component_id", "first_id"),
            "component_rows": F.coalesce("component_rows", "copies"),
        }
    )
