"""Market basket analysis: products that are bought in the same orders.

Counts are exact and cover every order, without generating all pairs of a large order in a single task:

* Products in fewer than ``min_orders`` orders cannot form a frequent pair and are filtered out first.
* Two products that share ``min_orders`` orders still share one after excluding each product's ``min_orders - 1``
  largest orders. Candidate pairs are generated from the remaining orders, then verified against the excluded ones
  (prefix filtering, after Chaudhuri, Ganti and Kaushik, 2006). An order with half the catalogue thus adds no candidates.
* The remaining products of a large order are split into blocks, and block pairs are distributed across the cluster.
* Grouping does not need every pair. Products linked by the same large orders are mapped to one representative, and
  only the representative generates candidate pairs in those orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.operators.components import connected_components
from stocktide.operators.sales import sold_items
from stocktide.policy import SALE_STATUSES
from stocktide.session import side_by_side
from stocktide.sources.scratch import materialize

# Orders with more products than this are considered large and are split into blocks of about this size.
BLOCK_SIZE = 32
# Number of largest orders compared per product when choosing representatives. Affects performance only.
COMPARED_ORDERS = 64


def basket_entries(
    orders: DataFrame, items: DataFrame, statuses: Sequence[str] = SALE_STATUSES
) -> DataFrame:
    """Return the distinct (``order_id``, ``product_id``) pairs of orders that count as sales."""
    entries = items.select("order_id", "product_id").distinct()
    return sold_items(orders, entries, statuses).select(*entries.columns)


class Baskets:
    """Product co-occurrence analysis over ``basket_entries``. The constructor triggers Spark jobs."""

    def __init__(self, entries: DataFrame, block_size: int = BLOCK_SIZE):
        self._block_size = block_size
        self._entries = materialize(
            entries.select("order_id", "product_id"), "basket-entries"
        )
        per_product = self._entries.groupBy("product_id").agg(
            F.count("*").alias("orders")
        )
        per_order = self._entries.groupBy("order_id").agg(F.count("*").alias("size"))
        self._products, self._orders = side_by_side(
            entries.sparkSession,
            lambda: materialize(per_product, "basket-products"),
            lambda: materialize(per_order, "basket-orders"),
        )

    def pairs(self, min_orders: int = 3) -> DataFrame:
        """Return product pairs that share at least ``min_orders`` orders, with their order counts and ``lift``."""
        pairs = self._shared_orders(min_orders, self._largest_orders(min_orders - 1))
        total_orders = self._orders.select(F.count("*")).scalar()
        denominator = F.col("orders_a").cast("double") * F.col("orders_b")
        lift = (
            F.col("shared_orders").cast("double") * total_orders / denominator
        ).alias("lift")
        return pairs.select(
            "product_a", "product_b", "shared_orders", "orders_a", "orders_b", lift
        )

    def groups(self, min_orders: int = 3, min_percent: int = 5) -> DataFrame:
        """Assign each product to its connected component, identified by the smallest product id.

        Two products are linked if they share at least ``min_orders`` orders and ``min_percent`` of each one's orders.
        """
        roots = connected_components(
            self._spanning_links(min_orders, min_percent)
        ).toDF("product_id", "root")
        members = self._products.join(roots, "product_id", "left")
        members = members.select(
            "product_id", F.coalesce("root", "product_id").alias("group_id")
        )
        non_root_counts = materialize(
            roots.groupBy(F.col("root").alias("group_id")).count(), "group-sizes"
        )
        group_size = (F.zeroifnull("count") + 1).alias("group_size")
        return members.join(non_root_counts, "group_id", "left").select(
            "product_id", "group_id", group_size
        )

    def _spanning_links(self, min_orders: int, min_percent: int) -> DataFrame:
        """Return a subset of the links that preserves the connected components.

        When products have the same largest orders and those suffice to link them, the one with the fewest orders is
        their representative (``leader``). Any product linked to a member by those orders alone is also linked to the
        representative, so the other members exclude all of those orders from candidate generation.
        """

        def meets_thresholds(shared_count: Column, order_count: Column) -> Column:
            return (shared_count >= min_orders) & (
                100 * shared_count >= min_percent * order_count
            )

        largest_orders = self._largest_orders(max(min_orders, COMPARED_ORDERS))
        eligible = largest_orders.join(self._products, "product_id").filter(
            meets_thresholds(F.size("held"), F.col("orders"))
        )
        leaders = eligible.groupBy("held").agg(
            F.min(F.struct("orders", "product_id"))["product_id"].alias("leader")
        )
        # Rebalance so the join has a plain shuffle on each side and skewed keys can be split across tasks.
        leader_links = eligible.join(leaders.hint("rebalance"), "held").filter(
            F.col("product_id") != F.col("leader")
        )
        leader_links = materialize(
            leader_links.select("product_id", "leader"), "followers"
        )

        excluded_ids = F.when(
            F.isnull("leader"), F.slice("held", 1, min_orders - 1)
        ).otherwise(F.col("held"))
        exclusions = largest_orders.join(leader_links, "product_id", "left").select(
            "product_id", excluded_ids.alias("held")
        )
        pairs = self._shared_orders(min_orders, materialize(exclusions, "held-back"))
        links = pairs.filter(
            meets_thresholds(F.col("shared_orders"), F.greatest("orders_a", "orders_b"))
        )
        return links.select("product_a", "product_b").union(leader_links)

    def _largest_orders(self, top_n: int) -> DataFrame:
        """For each product in a large order, collect up to ``top_n`` such orders into ``held``, largest first."""
        large_entries = self._entries.join(
            self._orders.filter(F.col("size") > self._block_size), "order_id"
        )
        size_window = Window.partitionBy("product_id").orderBy(
            F.desc("size"), "order_id"
        )
        top_entries = large_entries.withColumn(
            "place", F.row_number().over(size_window)
        ).filter(F.col("place") <= top_n)
        sorted_order_ids = F.sort_array(F.collect_list(F.struct("place", "order_id")))[
            "order_id"
        ]
        return materialize(
            top_entries.groupBy("product_id").agg(sorted_order_ids.alias("held")),
            "largest-orders",
        )

    def _shared_orders(self, min_orders: int, exclusions: DataFrame) -> DataFrame:
        """Return exact counts for pairs that reach ``min_orders`` and share an order outside their ``exclusions``."""
        frequent_products = self._products.filter(F.col("orders") >= min_orders)
        entries = self._entries.join(self._orders.filter(F.col("size") > 1), "order_id")
        entries = entries.join(frequent_products, "product_id", "left_semi")
        large_entries = entries.filter(F.col("size") > self._block_size)

        is_excluded = F.array_contains("held", F.col("order_id")).eqNullSafe(True)
        candidates = self._count_pairs(
            entries.join(exclusions, "product_id", "left").filter(~is_excluded)
        )

        for side in "ab":
            candidates = candidates.join(
                exclusions.toDF(f"product_{side}", f"held_{side}"),
                f"product_{side}",
                "left",
            )
        excluded_ids = F.array_union(
            F.coalesce("held_a", F.array()), F.coalesce("held_b", F.array())
        )
        candidates = candidates.select(
            "product_a", "product_b", "shared_orders", excluded_ids.alias("held")
        )
        viable_pairs = materialize(
            candidates.filter(F.col("shared_orders") + F.size("held") >= min_orders),
            "candidates",
        )

        matches = viable_pairs.select(
            "product_a", "product_b", F.explode("held").alias("order_id")
        )
        for side in "ab":
            side_entries = large_entries.select(
                "order_id", F.col("product_id").alias(f"product_{side}")
            )
            matches = matches.join(
                side_entries, ["order_id", f"product_{side}"], "left_semi"
            )
        counts = viable_pairs.drop("held").union(
            matches.select("product_a", "product_b", F.lit(1))
        )
        counts = counts.groupBy("product_a", "product_b").agg(
            F.sum("shared_orders").alias("shared_orders")
        )
        pairs = counts.filter(F.col("shared_orders") >= min_orders)
        for side in "ab":
            pairs = pairs.join(
                self._products.toDF(f"product_{side}", f"orders_{side}"),
                f"product_{side}",
            )
        return pairs

    def _count_pairs(self, entries: DataFrame) -> DataFrame:
        """Count shared orders per pair, replicating each entry to every block pair that includes its block."""
        num_blocks = F.ceil(F.col("size") / self._block_size)
        replicated = entries.select(
            "order_id",
            "product_id",
            F.pmod(F.xxhash64("product_id"), num_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
        )
        block = F.col("block")
        other_block = F.col("partner")
        product = F.col("product_id")
        block_pair_key = F.least(block, other_block).alias("low"), F.greatest(
            block, other_block
        ).alias("high")
        block_pairs = replicated.groupBy("order_id", *block_pair_key).agg(
            F.collect_list(F.when(block <= other_block, product)).alias("ones"),
            F.collect_list(F.when(block >= other_block, product)).alias("others"),
        )
        pairs = block_pairs.withColumn("one", F.explode("ones")).withColumn(
            "other", F.explode("others")
        )
        pairs = pairs.filter(
            (F.col("low") < F.col("high")) | (F.col("one") < F.col("other"))
        )
        pair_key = F.least("one", "other").alias("product_a"), F.greatest(
            "one", "other"
        ).alias("product_b")
        return pairs.groupBy(*pair_key).agg(F.count("*").alias("shared_orders"))
