"""PageRank over votes in groups: each voter of a group has an edge to each other candidate in it.

In each iteration, all that does not travel along an edge is shared evenly among the nodes. A score
is thus a sum of such even shares, each carried some number of steps along the edges. The steps can
be taken without knowing the shares, so no iteration has to wait for a global total.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    isnotnull,
    least,
    lit,
    nullifzero,
    when,
)

from studylake.operators.keys import join_aggregate
from studylake.storage.scratch import checkpoint, materialize

# A group with more voters and more candidates than this pools its votes instead of listing edges.
MAX_EDGES_PER_MEMBER = 8
_STEPS_PER_CHECKPOINT = 4


def page_rank(
    nodes: DataFrame, members: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Each ``node`` with its ``score`` after some iterations from an even start.

    ``members`` has one row per ``group`` and ``node``, with the flags ``votes`` and ``stands``.
    An edge weighs as many groups as give rise to it.
    """
    walks = _propagate_scores(nodes, _build_transitions(members, damping), iterations)
    carried = dict(walks.groupBy("steps").sum("amount").collect())
    shares: list[float] = []
    for _ in range(iterations + 1):
        under_way = sum(
            share * carried.get(steps, 0) for steps, share in enumerate(shares, 1)
        )
        shares.insert(0, (1 - under_way) / carried.get(0, 1))
    score = F.sum(col("amount") * get(lit(shares), col("steps")))
    return walks.groupBy("node").agg(score.alias("score"))


@dataclass(frozen=True)
class _Transitions:
    """The ``share`` of its amount that a node sends straight to a ``target``, or into a pool."""

    direct: DataFrame
    pooled: DataFrame | None

    def step(self, amounts: DataFrame) -> DataFrame:
        """The amounts that arrive at the nodes after one step."""
        sent = (col("share") * col("amount")).alias("amount")
        arriving = self.direct.join(amounts, "node").select("target", sent)
        if self.pooled is not None:
            paid_in = self.pooled.filter("share > 0").join(amounts, "node")
            pools = paid_in.groupBy("group").agg(F.sum(sent).alias("amount"))
            paid_out = join_aggregate(self.pooled.filter("stands"), pools, "group")
            arriving = arriving.union(paid_out.select("node", "amount"))
        return arriving.groupBy("target").sum("amount").toDF("node", "amount")


def _build_transitions(members: DataFrame, damping: float) -> _Transitions:
    sizes = members.groupBy("group").agg(
        count_if("votes").alias("voters"), count_if("stands").alias("candidates")
    )
    sized = checkpoint(
        join_aggregate(members, sizes.filter("voters > 0 AND candidates > 0"), "group")
    )
    edges_out = when(col("votes"), nullifzero(expr("candidates - int(stands)")))
    totals = sized.groupBy("node").agg(F.sum(edges_out).alias("total"))
    shared = materialize(
        join_aggregate(sized, totals, "node").select(
            "group",
            "node",
            "stands",
            when(edges_out > 0, damping / col("total")).alias("share"),
            (least("voters", "candidates") > MAX_EDGES_PER_MEMBER).alias("is_pooled"),
        )
    )
    listed = shared.filter("NOT is_pooled")
    pooled = shared.filter("is_pooled")
    candidates = listed.filter("stands").selectExpr("group", "node AS target")
    edges = (
        listed.filter("share > 0").join(candidates, "group").filter("node != target")
    )
    # A candidate is paid the whole pool, so it gives back what it put in itself.
    refunds = pooled.filter("stands AND share > 0").selectExpr("node", "node", "-share")
    direct = edges.select("node", "target", "share").union(refunds)
    direct = materialize(
        direct.groupBy("node", "target").agg(F.sum("share").alias("share"))
    )
    # With this filter stated, the shuffle of a step serves both its own rows and the next step.
    return _Transitions(
        direct.filter(isnotnull("target")), None if pooled.isEmpty() else pooled
    )


def _propagate_scores(
    nodes: DataFrame, routes: _Transitions, max_steps: int
) -> DataFrame:
    """The ``amount`` that reaches each ``node`` in exactly ``steps`` steps if all start with 1."""
    # A step through pools reads its input twice, so such steps cannot be chained in one plan.
    block_size = _STEPS_PER_CHECKPOINT if routes.pooled is None else 1
    latest = nodes.select("node", lit(1.0).alias("amount"))
    blocks = [latest.withColumn("steps", lit(0))]
    for first in range(1, max_steps + 1, block_size):
        block = []
        for steps in range(first, min(first + block_size, max_steps + 1)):
            latest = routes.step(latest)
            block.append(latest.withColumn("steps", lit(steps)))
        blocks.append(checkpoint(reduce(DataFrame.union, block)))
        latest = blocks[-1].filter(col("steps") == steps).drop("steps")
    return reduce(DataFrame.union, blocks)
