"""Market basket queries for products that are bought together."""

from pyspark.sql import DataFrame, SparkSession

from stocktide.operators.baskets import Baskets, basket_entries
from stocktide.queries.common import WITH_SALES
from stocktide.sources.shop import orders_and_items

_WITH_PAIRS = f"""{WITH_SALES},
entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM (SELECT DISTINCT order_id, product_id FROM units)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders, a.n AS orders_a,
        b.n AS orders_b
    FROM entries a JOIN entries b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) >= 3)"""


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same orders, since a stockout of one reduces sales of the other."""
    return Baskets(basket_entries(*orders_and_items(spark, data_dir))).pairs()


CO_PURCHASE_PAIRS_SQL = f"""{_WITH_PAIRS}
SELECT *, shared_orders * (SELECT count(DISTINCT order_id) FROM units) / (orders_a * orders_b) AS lift FROM pairs"""


def co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-purchase graph, as groups of products to restock together."""
    return Baskets(basket_entries(*orders_and_items(spark, data_dir))).groups()


CO_PURCHASE_GROUPS_SQL = f"""{_WITH_PAIRS},
links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs WHERE 20 * shared_orders >= greatest(orders_a, orders_b)),
reached AS (
    SELECT product_id, product_id AS origin FROM spans
    UNION SELECT other, origin FROM reached JOIN links ON one = product_id AND origin < other),
members AS (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY 1)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members"""
