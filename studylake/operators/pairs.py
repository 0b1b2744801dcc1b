"""Count co-occurrences within groups without generating every pair in a large group.

Each member's largest group is its *primary group* (``home``). Its pairs in that group are never
enumerated: they are counted from the group size, or looked up for pairs that also co-occur
elsewhere. The cost of a single huge group is therefore linear in its size instead of quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
)

from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import checkpoint

# Rows per side of a tile. Each join key in a tiled join yields at most about TILE_ROWS**2 matches.
TILE_ROWS = 512


def with_primary_groups(
    links_df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Map distinct links to ``group``, ``member``, group ``size`` and primary group (``home``)."""
    links_df = links_df.select(
        col(group_col).alias("group"), col(member_col).alias("member")
    )
    sized_df = join_aggregate(
        links_df, links_df.groupBy("group").agg(count("*").alias("size")), "group"
    )
    primary_group = F.max(struct("size", "group"))["group"].alias("home")
    return checkpoint(
        join_aggregate(
            sized_df, sized_df.groupBy("member").agg(primary_group), "member"
        )
    )


def count_secondary_cooccurrences(
    memberships_df: DataFrame, once_per_pair: bool = False
) -> DataFrame:
    """Count co-occurrences of each ``member`` and ``other`` outside the member's primary group.

    ``times`` counts those shared groups, and ``also_at_home`` flags pairs that share the primary
    group too. With ``once_per_pair``, only pairs where ``member < other`` are returned.
    """
    secondary_df = memberships_df.filter("group != home AND size > 1")
    others_df = memberships_df.filter("size > 1").select(
        "group", "size", col("member").alias("other")
    )
    pair_counts_df = (
        tiled_join(secondary_df, others_df, "group", "member", "other")
        .filter("member < other" if once_per_pair else "member != other")
        .groupBy("member", "other", "home")
        .agg(count("*").alias("times"))
    )
    membership_lookup_df = memberships_df.selectExpr(
        "group AS home", "member AS other", "true AS is_resident"
    )
    return pair_counts_df.join(membership_lookup_df, ["home", "other"], "left").select(
        "member", "other", "times", isnotnull("is_resident").alias("also_at_home")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_id_col: str, right_id_col: str
) -> DataFrame:
    """Inner join on ``key``, salting both sides to spread skewed keys across many tasks.

    Both sides must have the same ``size``, an estimate of the rows per side for that key. Each key's
    cross product is split into a square grid of tiles; small keys fit in one and are not replicated.
    """
    tiles_per_axis = ceil(col("size") / TILE_ROWS).cast("int")

    def assign_tiles(
        df: DataFrame, id_col: str, salt_axis: str, replication_axis: str
    ) -> DataFrame:
        tile_indexes = explode(sequence(lit(0), tiles_per_axis - 1))
        salted_df = df.withColumn(salt_axis, pmod(F.hash(id_col), tiles_per_axis))
        return salted_df.withColumn(replication_axis, tile_indexes).drop("size")

    join_keys = [key, "tile_row", "tile_column"]
    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_left_df = assign_tiles(
        left, left_id_col, "tile_row", "tile_column"
    ).repartition(num_partitions, *join_keys)
    tiled_right_df = assign_tiles(
        right, right_id_col, "tile_column", "tile_row"
    ).repartition(num_partitions, *join_keys)
    return tiled_left_df.join(tiled_right_df, join_keys).drop("tile_row", "tile_column")
