"""Order status derivation from a change feed with duplicate, late or out-of-order updates.

Updates are applied in order of ``changed_at``, then ``update_id``, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.rules import is_sale
from stocktide.operators.candidates import candidates
from stocktide.operators.ordering import SORT_RUN_COLUMN, sorted_runs
from stocktide.sources.scratch import materialize

CHANGE_COLUMNS = ("order_id", "order_status", "changed_at", "update_id")


def _is_valid_update() -> Column:
    return (
        F.col("order_id").isNotNull()
        & F.col("order_status").isNotNull()
        & F.col("changed_at").isNotNull()
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a non-null order ID, status and timestamp."""
    return updates.filter(_is_valid_update())


def latest_change() -> Column:
    """Return an aggregate for the latest update: a struct of ``changed_at``, ``update_id`` and ``order_status``."""
    return F.max(F.struct("changed_at", "update_id", "order_status"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each order. Each task shuffles only its local latest row per order."""
    latest_first = Window.partitionBy("order_id").orderBy(
        F.desc("changed_at"), F.desc("update_id")
    )
    ranked = filter_valid_updates(updates).withColumn(
        "place", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def current_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per order with its ``exported_status`` and its latest update's status, time and ID, if any."""
    exported = orders.selectExpr(
        "order_id", "order_purchase_timestamp", "order_status AS exported_status"
    )
    latest = latest_updates(updates).select(*CHANGE_COLUMNS)
    merged = exported.dropDuplicates(["order_id"]).join(latest, "order_id", "left")
    return merged.withColumn(
        "order_status", F.coalesce("order_status", "exported_status")
    )


def get_changed_orders(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``stored`` orders that have a newer update in the feed, with that update applied."""
    existing = stored.withColumn("shown", F.struct("changed_at", "update_id")).drop(
        *CHANGE_COLUMNS[1:]
    )
    # Nulls sort first, so any update counts as newer for an order that has never been updated.
    is_newer = F.struct("changed_at", "update_id") > F.col("shown")
    return (
        existing.join(latest_updates(updates), "order_id")
        .filter(is_newer)
        .drop("shown")
    )


def get_rejected_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that cannot be applied, with a ``reason`` of 'unusable' or 'unknown_order'.

    Order IDs are deduplicated on both sides before the anti join, so duplicate keys cannot skew it.
    """
    changes = updates.select(*CHANGE_COLUMNS)
    valid = filter_valid_updates(changes)
    referenced_ids = valid.select("order_id").distinct()
    known_ids = candidates(orders, valid, "order_id").select("order_id").distinct()
    unknown_ids = materialize(
        referenced_ids.join(known_ids, "order_id", "left_anti"), "unknown-orders"
    )
    unknown = valid.join(unknown_ids, "order_id", "left_semi").withColumn(
        "reason", F.lit("unknown_order")
    )
    return (
        changes.filter(~_is_valid_update())
        .withColumn("reason", F.lit("unusable"))
        .unionByName(unknown)
        .distinct()
    )


def with_current_status(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace each order row's exported status with its status from ``latest_updates``, preserving duplicates.

    The order ID is also taken from the update. This stops Spark from propagating the join's output partitioning
    downstream, where it would prevent adaptive query execution (AQE) from splitting a skewed order key.
    """
    changes = latest.selectExpr("order_id AS changed_id", "order_status AS new_status")
    updated = orders.join(
        changes, F.col("order_id") == F.col("changed_id"), "left"
    ).withColumns(
        {
            "order_id": F.coalesce("changed_id", "order_id"),
            "order_status": F.coalesce("new_status", "order_status"),
        }
    )
    return updated.select(*orders.columns)


def flipped_orders(
    orders: DataFrame, previous: DataFrame, incoming: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return the ``order_id`` and purchase ``date`` of orders that start or stop counting as a sale when the
    ``incoming`` updates are merged with the ``previous`` ones."""
    orders, previous = (
        candidates(df, incoming, "order_id") for df in (orders, previous)
    )
    prior = previous.join(
        incoming.select("order_id").distinct(), "order_id", "left_semi"
    )
    changes = prior.selectExpr(*CHANGE_COLUMNS, "true AS earlier").union(
        incoming.selectExpr(*CHANGE_COLUMNS, "false")
    )
    change = F.struct("changed_at", "update_id", is_sale(statuses).alias("sale"))
    sale_flags = changes.groupBy("order_id").agg(
        F.max(F.when(F.col("earlier"), change))["sale"].alias("was"),
        F.max(change)["sale"].alias("is_now"),
    )
    sale_flag_changed = F.coalesce("was", is_sale(statuses), F.lit(False)) != F.col(
        "is_now"
    )
    dated = orders.selectExpr(
        "order_id", "order_status", "CAST(order_purchase_timestamp AS date) AS date"
    ).distinct()
    return (
        dated.join(sale_flags, "order_id")
        .filter(sale_flag_changed)
        .select("order_id", "date")
        .dropna()
    )


def build_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per order, with version numbers, ``valid_from`` and ``valid_to``.

    Version 1 is the exported status. An update that repeats the current status does not create a version. Most
    orders have no updates and bypass the sort.
    """
    exported = orders.selectExpr(
        "order_id", "order_status", "order_purchase_timestamp AS valid_from"
    ).distinct()
    changes = filter_valid_updates(updates).select(*CHANGE_COLUMNS).distinct()
    changed_ids = changes.select("order_id", F.lit(True).alias("changes")).distinct()
    exported = materialize(
        exported.join(changed_ids, "order_id", "left"), "exported-orders"
    )
    events = changes.withColumn("valid_from", F.col("changed_at")).unionByName(
        exported.filter("changes").drop("changes"), allowMissingColumns=True
    )
    unchanged = (
        exported.filter("changes IS NULL")
        .drop("changes")
        .withColumn("version", F.lit(1))
    )
    return _versions(events).unionByName(unchanged, allowMissingColumns=True)


def _versions(events: DataFrame) -> DataFrame:
    """Assign version numbers for orders that have an exported event, identified by its null ``update_id``.

    Events are range-partitioned evenly, so an order with many updates is split into chunks across tasks. Only the
    first and last order of a partition can be split; their chunks are linked using one summary row per chunk.
    """
    runs = sorted_runs(events, ["order_id", "changed_at", "update_id"])
    bounds = runs.groupBy(SORT_RUN_COLUMN).agg(
        F.explode(F.array(F.min("order_id"), F.max("order_id"))).alias("order_id")
    )
    # Both broadcast tables contain at most two rows per partition.
    links = _link_history_chunks(
        _steps(
            runs.join(F.broadcast(bounds), ["order_id", SORT_RUN_COLUMN], "left_semi")
        )
    )
    transitions = _steps(runs).join(
        F.broadcast(links), ["order_id", SORT_RUN_COLUMN], "left"
    )
    local_version = F.col("step") - F.zeroifnull("carried_over")
    return transitions.filter(
        F.coalesce("order_known", "piece_known") & (local_version > 0)
    ).select(
        "order_id",
        (F.zeroifnull("versions_before") + local_version).cast("int").alias("version"),
        "order_status",
        "valid_from",
        F.coalesce("next_from", "next_piece_from").alias("valid_to"),
    )


def _steps(runs: DataFrame) -> DataFrame:
    """Return the status transitions within each chunk, numbered from 1, ignoring adjacent chunks."""
    by_chunk = Window.partitionBy("order_id", SORT_RUN_COLUMN).orderBy(
        "changed_at", "update_id"
    )
    status = F.struct("order_status")
    flags = {
        "differs": ~status.eqNullSafe(F.lag(status).over(by_chunk)),
        "piece_known": F.first("update_id").over(by_chunk).isNull(),
    }
    transitions = runs.withColumns(flags).filter("differs")
    return transitions.withColumns(
        {
            "step": F.row_number().over(by_chunk),
            "next_from": F.lead("valid_from").over(by_chunk),
        }
    )


def _link_history_chunks(transitions: DataFrame) -> DataFrame:
    """Compute the version offsets and validity boundaries that link the chunks of an order's history.

    ``carried_over`` is 1 if a chunk starts with the previous chunk's last status, otherwise 0.
    """
    chunks = transitions.groupBy("order_id", SORT_RUN_COLUMN).agg(
        F.count("*").alias("steps"),
        F.some("piece_known").alias("piece_known"),
        F.min_by(F.struct("order_status"), "step").alias("first_status"),
        F.max_by(F.struct("order_status"), "step").alias("last_status"),
        F.min_by("valid_from", "step").alias("first_from"),
        F.min_by("next_from", "step").alias("second_from"),
    )
    by_order = Window.partitionBy("order_id").orderBy(SORT_RUN_COLUMN)
    is_continuation = F.col("first_status").eqNullSafe(
        F.lag("last_status").over(by_order)
    )
    chunks = chunks.withColumn("carried_over", is_continuation.cast("int"))
    version_count = F.col("steps") - F.col("carried_over")
    first_valid_from = F.when(
        F.col("carried_over") == 1, F.col("second_from")
    ).otherwise(F.col("first_from"))
    later_chunks = (
        Window.partitionBy("order_id")
        .orderBy(F.desc(SORT_RUN_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.select(
        "order_id",
        SORT_RUN_COLUMN,
        "carried_over",
        F.first("piece_known").over(by_order).alias("order_known"),
        (F.sum(version_count).over(by_order) - version_count).alias("versions_before"),
        F.min(first_valid_from).over(later_chunks).alias("next_piece_from"),
    )
