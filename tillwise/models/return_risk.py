"""A scorecard model for the probability that a transaction is a return.

The model is a table with one weight of evidence per feature value: how far that value shifts the
log-odds of a return. It is trained on exact counts in one pass, is human-readable, and is applied
with joins. A null or unseen value has zero weight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from tillwise.functions.measures import sum_measures, total
from tillwise.functions.parsing import as_decimal, as_quantity
from tillwise.operators.alignment import attach_scalars
from tillwise.operators.running import with_running_columns
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize

# Smoothing prior: every feature value starts with this many returns at the overall odds.
PRIOR_RETURNS = 10

# The model row that holds the overall log-odds.
INTERCEPT = "intercept"


def _feature_columns() -> dict[str, Column]:
    """Return the model features as string columns. The order amount is excluded."""
    return {
        "category": col("category"),
        "channel": col("channel"),
        "customer_segment": col("customer_segment"),
        "discount_pct": as_decimal("discount_pct").cast("string"),
        "quantity": as_quantity("quantity").cast("string"),
    }


def _label_counts() -> list[Column]:
    is_return = col("is_return")
    return [count_if(is_return).alias("returns"), count_if(~is_return).alias("sales")]


def train(labelled_df: DataFrame) -> DataFrame:
    """Fit a ``weight`` per ``feature`` and ``value`` from raw rows labelled with ``is_return``."""
    features = {INTERCEPT: lit("")} | _feature_columns()
    counts = materialize(
        labelled_df.groupBy(*_feature_columns())
        .agg(*_label_counts())
        .withColumns(features)
        .unpivot(["returns", "sales"], list(features), "feature", "value")
        .filter(isnotnull("value"))
        .groupBy("feature", "value")
        .agg(*sum_measures("returns", "sales"))
    )
    is_intercept = col("feature") == INTERCEPT
    returns = col("returns")
    odds = col("odds")
    overall_odds = counts.filter(is_intercept).agg(
        ((total(returns) + 0.5) / (total("sales") + 0.5)).alias("odds")
    )
    odds_ratio = (returns + PRIOR_RETURNS) / (col("sales") * odds + PRIOR_RETURNS)
    weight = log(when(is_intercept, odds).otherwise(odds_ratio)).alias("weight")
    return attach_scalars(counts, overall_odds).select(*counts.columns, weight)


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``return_probability`` to raw rows, using a stored ``model``."""
    feature = col("feature")
    scored = df
    log_odds = model.filter(feature == INTERCEPT).agg(total("weight")).scalar()
    for name, value in _feature_columns().items():
        weights = model.filter(feature == name).selectExpr(
            "value AS _value", f"weight AS _{name}"
        )
        scored = join_lookup(
            scored.withColumn("_value", value), weights, ["_value"], "row_seq"
        )
        log_odds += zeroifnull(f"_{name}")
    return scored.select(
        *df.columns, (1 / (1 + exp(-log_odds))).alias("return_probability")
    )


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics: ROC AUC, and the predicted and actual return rates.

    The distinct scores are sorted in parallel, so the AUC is exact at any cardinality.
    """
    probability = col("return_probability")
    score_counts = scored.groupBy(probability).agg(
        *_label_counts(), F.sum(probability).alias("expected_returns")
    )
    ranked = with_running_columns(
        materialize(score_counts), [], [probability], sums={"sales_so_far": "sales"}
    )
    concordant_pairs = col("returns") * (col("sales_so_far") - col("sales") / 2)
    totals = ranked.withColumn("outranked", concordant_pairs).agg(
        *sum_measures("returns", "sales", "expected_returns", "outranked")
    )
    row_count = col("returns") + col("sales")
    return totals.select(
        row_count.alias("scored_rows"),
        try_divide(try_divide("outranked", "returns"), "sales").alias("roc_auc"),
        try_divide("expected_returns", row_count).alias("mean_probability"),
        try_divide("returns", row_count).alias("return_share"),
    )
