"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    # AQE splits skewed join partitions and switches to a hash join when runtime statistics show one side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # An hourly batch of orders can be too large to broadcast yet match few items. A Bloom filter on the order IDs
    # (at most 64 MB) drops non-matching items before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100t",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "50000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "50000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "536870912",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": "536870912",
    # Apply per-group top-N limits before the shuffle even when N is large, such as with a high starting stock.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000000000",
    # Stages and micro-batches repeat the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "stocktide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Cluster size and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Exceptions propagate only after all actions have finished, so no writes are still in progress.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
