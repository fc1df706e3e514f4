"""Exact co-purchase counts: which products are bought by the same customers.

Pair generation is quadratic in a customer's distinct products, and a guest account buys nearly all
of them. To avoid this skew, the customers with the most products are excluded from pairing. Each
gets one bit in a per-product bitmask instead, and the number of them that two products share is
the bit count of the AND of their masks.

Products are shuffled as integer ids, each pair is counted in one direction, and names are joined
back last.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillwise.operators.cleaning import drop_missing
from tillwise.operators.ranking import top_per_group
from tillwise.operators.running import number_rows
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import create_constant_table

DEFAULT_TOP_K = 10
MASKED_CUSTOMERS = 8
# Maximum block size when pairing the products of an unmasked customer.
PRODUCTS_PER_BLOCK = 1024
# Target number of pairs per task: the cross product of two full blocks.
PAIRS_PER_TASK = PRODUCTS_PER_BLOCK**2

_PRODUCT_KEYS = ("product_name", "category")


def products_also_bought(transactions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each product's top ``k`` co-purchased products by ``shared_buyers``.

    Ties are broken by name, then category. ``lift`` is the ratio of shared buyers to the number
    expected if customers chose the two products independently. Rows with a null customer, product
    name or category are dropped. Those three columns are scanned more than once, so
    ``transactions`` should be materialized.
    """
    purchases = drop_missing(transactions, ["customer_id", *_PRODUCT_KEYS])
    product_index = _index_products(purchases)
    baskets = _build_baskets(purchases, product_index)
    basket_sizes = materialize(
        baskets.groupBy("customer_id").agg(F.sum(size("numbers")).alias("size"))
    )
    top_customers = basket_sizes.orderBy(desc("size"), "customer_id").take(
        MASKED_CUSTOMERS
    )
    masked_ids = [customer_id for customer_id, _ in top_customers]
    products = materialize(
        product_index.join(_aggregate_buyers(baskets, masked_ids), "number")
    )

    is_paired = ~col("customer_id").isin(masked_ids)
    pairs_per_customer = when(is_paired, expr("size * (size - 1) DIV 2"))
    n_customers, n_pairs = basket_sizes.agg(
        count("*"), zeroifnull(F.sum(pairs_per_customer))
    ).first()
    candidates = _generate_product_pairs(baskets.filter(is_paired), n_pairs).union(
        _select_bitmask_candidates(products, k)
    )
    pair_counts = materialize(
        candidates.groupBy("number", "other").agg(F.sum("paired").alias("paired"))
    )

    companions = products.select("number", *_PRODUCT_KEYS, "buyers").toDF(
        "other", "companion_name", "companion_category", "companion_buyers"
    )
    top_pairs = join_lookup(
        _select_top_companions(pair_counts, products, k), products, ["number"], "other"
    )
    return join_lookup(top_pairs, companions, ["other"], "number").selectExpr(
        *_PRODUCT_KEYS,
        "position",
        "companion_name",
        "companion_category",
        "buyers",
        "companion_buyers",
        "shared_buyers",
        f"shared_buyers * {n_customers}D / (double(buyers) * companion_buyers) AS lift",
    )


def _index_products(purchases: DataFrame) -> DataFrame:
    """Assign each distinct product a surrogate key, ``number``, in name and category order."""
    products = materialize(purchases.select(*_PRODUCT_KEYS).distinct())
    return materialize(number_rows(products, [], _PRODUCT_KEYS, "number"))


def _build_baskets(purchases: DataFrame, product_index: DataFrame) -> DataFrame:
    """Collect each customer's distinct product ``numbers`` into one row with a null ``block``.

    A customer with more than `PRODUCTS_PER_BLOCK` purchases gets one row per block instead.
    """
    purchase_counts = purchases.groupBy("customer_id").count()
    frequent_buyers = materialize(
        purchase_counts.filter(col("count") > PRODUCTS_PER_BLOCK)
    )

    # Salting by row number spreads even one customer's purchases of one product across the
    # partitions of a shuffle join.
    row_key = col("row_seq" if "row_seq" in purchases.columns else "customer_id").alias(
        "row_key"
    )
    joined = join_lookup(
        purchases.select("customer_id", *_PRODUCT_KEYS, row_key),
        product_index,
        _PRODUCT_KEYS,
        "row_key",
    )
    joined = join_lookup(joined, frequent_buyers, ["customer_id"], "row_key")
    block = when(col("count").isNotNull(), floor(col("number") / PRODUCTS_PER_BLOCK))
    baskets = joined.groupBy("customer_id", block.alias("block"))
    return materialize(baskets.agg(sort_array(collect_set("number")).alias("numbers")))


def _aggregate_buyers(baskets: DataFrame, masked_ids: Sequence[str]) -> DataFrame:
    """Compute the ``buyers`` count and the customer bitmask ``mask`` per product ``number``."""
    bits = (
        when(col("customer_id") == customer_id, 2**i)
        for i, customer_id in enumerate(masked_ids)
    )
    return (
        baskets.withColumn("bit", coalesce(*bits, lit(0)))
        .select("bit", explode("numbers").alias("number"))
        .groupBy("number")
        .agg(count("*").alias("buyers"), bit_or("bit").alias("mask"))
    )


def _generate_product_pairs(baskets: DataFrame, n_pairs: int) -> DataFrame:
    """Generate one row per customer and product pair, with the lower product number first.

    Pairs are partially aggregated before any shuffle. A basket's size in bytes is a poor predictor
    of its pair count, so the partition count is derived from ``n_pairs``. It is raised to the
    default parallelism and capped at ``spark.sql.shuffle.partitions``.
    """
    spark = baskets.sparkSession
    target_partitions = max(
        math.ceil(n_pairs / PAIRS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    n_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    other_blocks = baskets.toDF("customer_id", "other_block", "others")
    block_pairs = baskets.join(other_blocks, "customer_id").filter(
        "block < other_block"
    )
    return (
        baskets.select("numbers")
        .unionByName(block_pairs.select("numbers", "others"), allowMissingColumns=True)
        .repartition(n_partitions)
        .selectExpr("explode(numbers) AS number", "coalesce(others, numbers) AS others")
        .select("number", explode("others").alias("other"), lit(1).alias("paired"))
        .filter("number < other")
    )


def _select_bitmask_candidates(products: DataFrame, k: int) -> DataFrame:
    """Pair each product with its top ``k`` companions, counting only masked customers.

    The output has the same format as `_generate_product_pairs`. Any other product that shares only
    masked buyers with it cannot outrank these candidates, so it is safe to prune.
    """
    top_per_mask = top_per_group(products.filter("mask > 0"), ["mask"], k + 1, "number")
    top_rows = top_per_mask.select("mask", "number").collect()
    candidate_rows = [
        (mask, other)
        for mask in {mask for mask, _ in top_rows}
        for neg_overlap, other in sorted(
            (-(mask & other_mask).bit_count(), n) for other_mask, n in top_rows
        )[: k + 1]
        if neg_overlap
    ]
    # Safe to broadcast: at most k + 1 rows for each of the 2**MASKED_CUSTOMERS masks.
    mask_lookup = broadcast(
        create_constant_table(
            products.sparkSession, candidate_rows, mask="int", other="bigint"
        )
    )
    candidates = products.join(mask_lookup, "mask").filter("number != other")
    return candidates.selectExpr(
        "least(number, other) AS number",
        "greatest(number, other) AS other",
        "0 AS paired",
    )


def _select_top_companions(
    pair_counts: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return each product's top ``k`` companion numbers. ``pair_counts`` holds each pair once."""
    masks = products.select("number", "mask")
    pairs = join_lookup(pair_counts, masks, ["number"], "other")
    pairs = join_lookup(pairs, masks.toDF("other", "other_mask"), ["other"], "number")
    symmetric_pairs = pairs.selectExpr(
        "stack(2, number, other, other, number) AS (number, other)",
        "paired + bit_count(mask & other_mask) AS shared_buyers",
    )
    return materialize(
        top_per_group(symmetric_pairs, ["number"], k, desc("shared_buyers"), "other")
    )
