"""Helpers for increasing parallelism and cluster utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def repartition_small_scan(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a file scan that has at most half as many splits as the cluster has cores.

    JSON compresses so well that a few splits can take minutes to parse. Larger inputs
    are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, unique_key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order.

    If an action fails, its exception is raised after all the others have finished.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
