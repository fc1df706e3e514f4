"""Validation of typed transactions against the expected value domains and the product catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, count, explode, expr, lit, when

from tillwise.domains import DISCOUNT_WEIGHTS, QUANTITY_WEIGHTS, SEGMENTS
from tillwise.functions.money import BILLING_INCREMENT
from tillwise.operators.alignment import attach_scalars, densify
from tillwise.operators.pricing import flatten_catalog, with_list_price
from tillwise.operators.skew import join_lookup
from tillwise.schema import FIELDS, TRANSACTION_SCHEMA, require_types

# Maps each rule name to the SQL predicate that flags a violation. A null result is not a violation.
RULES = {
    "missing_field": " OR ".join(f"{name} IS NULL" for name in FIELDS),
    "negative_revenue": "revenue < 0",
    "odd_revenue": f"revenue % {BILLING_INCREMENT} != 0",
    "odd_quantity": f"quantity NOT IN {tuple(QUANTITY_WEIGHTS)}",
    "odd_discount": f"discount_pct NOT IN {tuple(DISCOUNT_WEIGHTS)}",
    "unknown_segment": f"customer_segment NOT IN {SEGMENTS}",
    "unknown_category": "category IS NOT NULL AND is_category IS NULL",
    "unknown_product": "category IS NOT NULL AND product_name IS NOT NULL AND list_slot IS NULL",
}


def offenders(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``transaction_id`` and violated ``rules`` of each row failing any of `RULES`."""
    require_types(transactions, TRANSACTION_SCHEMA, "the transactions")
    categories = catalog.select("category", lit(True).alias("is_category"))
    violated_rules = array_compact(
        array(*(when(expr(predicate), rule) for rule, predicate in RULES.items()))
    )
    return (
        join_lookup(transactions, categories, ["category"], "transaction_id")
        .transform(with_list_price, flatten_catalog(catalog))
        .filter(" OR ".join(f"({predicate})" for predicate in RULES.values()))
        .select("transaction_id", violated_rules.alias("rules"))
    )


def violation_counts(invalid_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count ``violations`` per rule in `offenders` output and attach the total ``checked_rows``."""
    violations = invalid_rows.select(explode("rules").alias("rule"))
    counts = densify(
        violations.groupBy("rule").agg(count("*").alias("violations")), "rule", [*RULES]
    )
    checked_count = transactions.agg(count("*").alias("checked_rows"))
    return attach_scalars(counts.drop("position"), checked_count)
