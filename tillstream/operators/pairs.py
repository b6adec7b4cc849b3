"""Find item pairs that co-occur in at least two groups, without enumerating every pair per group.

Uses the prefix filter from set-overlap joins. An item's anchor is its largest group. If two items
share two groups, the smaller group is the anchor of neither. Candidates are therefore generated
with each item excluded from its anchor, and the anchors are then checked by lookup. The largest
group is the anchor of all its items and yields no candidates. The second largest pairs only the
items it shares with the largest, and all of those pairs qualify.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.operators.groups import ROW_COUNT, Groups
from tillstream.scratch import materialize

ITEMS_PER_BLOCK = 256

_ITEM_COLUMNS = ("item", "groups", "anchor")


def find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Return pairs `item_a` < `item_b` with `shared` >= 2, given distinct (`group`, `item`) rows.

    `groups_a` and `groups_b` are the number of groups containing each item. `members` is read
    several times.
    """
    with_group_size = Groups.of(members, ["group"]).join_to(members)
    anchor = F.max(struct(ROW_COUNT, "group"))["group"].alias("anchor")
    non_anchor_members = materialize(
        Groups.of(with_group_size, ["item"], anchor)
        .join_to(members)
        .where(col("group") != col("anchor"))
        .withColumnRenamed(ROW_COUNT, "groups")
    )

    pairs = _count_pairs(non_anchor_members)
    for side, other_side in (("a", "b"), ("b", "a")):
        anchor_lookup = members.select(
            col("group").alias(f"anchor_{side}"),
            col("item").alias(f"item_{other_side}"),
            lit(1).alias(f"in_anchor_{side}"),
        )
        pairs = pairs.join(
            anchor_lookup, [f"anchor_{side}", f"item_{other_side}"], "left"
        )

    in_second_anchor = when(col("anchor_a") != col("anchor_b"), col("in_anchor_b"))
    shared_count = (
        col("count") + zeroifnull("in_anchor_a") + zeroifnull(in_second_anchor)
    )
    return (
        pairs.withColumn("shared", shared_count)
        .where("shared >= 2")
        .select("item_a", "item_b", "shared", "groups_a", "groups_b")
    )


def _count_pairs(members: DataFrame) -> DataFrame:
    """Count shared groups per candidate pair, splitting large groups into blocks to avoid skew."""
    members = Groups.of(members, ["group"]).where(col(ROW_COUNT) > 1).join_to(members)
    num_blocks = ceil(col(ROW_COUNT) / ITEMS_PER_BLOCK)
    item_block = pmod(xxhash64("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    left, right = (
        members.select(
            "group",
            block.alias("block"),
            *[col(name).alias(f"{name}_{side}") for name in _ITEM_COLUMNS],
        )
        for side, block in (("a", item_block), ("b", all_blocks))
    )
    return (
        left.join(right, ["group", "block"])
        .where(col("item_a") < col("item_b"))
        .groupBy(*[f"{name}_{side}" for side in "ab" for name in _ITEM_COLUMNS])
        .count()
    )
