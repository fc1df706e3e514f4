"""K-means clustering of customers on recency, frequency and spend.

Each step is one aggregation over all customers, and only centres are collected. Several k-means++
initializations run together, and the lowest-cost one is refined. Sampling uses hashes of customer
IDs, so unlike with MLlib's initialization the clusters do not depend on partitioning.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    lit,
    log1p,
    posexplode,
    struct,
    try_divide,
)

from tillwise.functions.draws import DEFAULT_SEED, uniform_random
from tillwise.operators.customers import customer_totals

FEATURES = {
    "recency": "CAST(recency_days AS DOUBLE)",
    "frequency": "log1p(orders)",
    "spend": "log1p(greatest(revenue, 0))",
}

# Number of initializations to compare, and the number of trial iterations for each.
STARTS, TRIAL_ITERATIONS = 8, 3

# The fit has converged when at most this fraction of customers changes cluster in an iteration.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 100

# Round aggregates before reuse so that floating-point summation order cannot change the result.
_ROUNDING_DIGITS = 9


@dataclass(frozen=True)
class ClusteringResult:
    """Customers with their ``cluster_no``, each cluster's centre and size, and fit diagnostics."""

    customers: DataFrame
    centres: DataFrame
    scaling: dict[str, dict[str, float]]
    iterations: int
    settled: bool


def cluster_customers(
    transactions: DataFrame, k: int = 4, seed: int = DEFAULT_SEED
) -> ClusteringResult:
    """Assign customers to ``k`` clusters based on their standardized `FEATURES`."""
    totals = customer_totals(transactions)
    totals = totals.select("customer_id", "recency_days", "orders", "revenue")
    scaling = _compute_scaling_stats(totals)
    points = totals.withColumns(
        {
            name: (F.expr(expr) - scaling[name]["mean"])
            / (scaling[name]["stddev"] or np.inf)
            for name, expr in FEATURES.items()
        }
    )
    centres, iterations, converged = _run_lloyd_iterations(
        points, _select_best_centres(points, _init_kmeans_plus_plus(points, k, seed))
    )

    assignments = points.withColumn("cluster_no", _nearest_centre_index(centres))
    cluster_stats = assignments.groupBy("cluster_no").agg(
        count("*").alias("customers"), *(avg(name).alias(name) for name in FEATURES)
    )
    return ClusteringResult(
        assignments.drop(*FEATURES), cluster_stats, scaling, iterations, converged
    )


def _compute_scaling_stats(totals: DataFrame) -> dict[str, dict[str, float]]:
    """Compute the mean and standard deviation of each feature."""
    moments = (
        F.expr(f"struct(avg({expr}), stddev_pop({expr}))") for expr in FEATURES.values()
    )
    stats = totals.agg(*moments).first()
    return {
        name: {
            "mean": round(mean or 0.0, _ROUNDING_DIGITS),
            "stddev": round(stddev or 0.0, _ROUNDING_DIGITS),
        }
        for name, (mean, stddev) in zip(FEATURES, stats)
    }


def _init_kmeans_plus_plus(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample `STARTS` sets of centres, weighting by squared distance to the nearest earlier one."""
    candidates = np.zeros((STARTS, k, len(FEATURES)))
    for centre_idx in range(k):
        sample_aggs = []
        for start_idx, centres in enumerate(candidates):
            weight = (
                array_min(_squared_distances(centres[:centre_idx]))
                if centre_idx
                else lit(1.0)
            )
            exponential_draw = -log1p(
                -uniform_random("customer_id", f"centre {start_idx}.{centre_idx}", seed)
            )
            sample_aggs.append(
                F.max(struct(try_divide(weight, exponential_draw), *FEATURES))
            )
        for centres, sample in zip(candidates, points.agg(*sample_aggs).first()):
            centres[centre_idx] = sample[1:] if sample else 0
    return candidates


def _select_best_centres(points: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Run trial iterations on every set of centres and return the set with the lowest cost."""
    for _ in range(TRIAL_ITERATIONS):
        distances_by_start = posexplode(
            array(*map(_squared_distances, candidates))
        ).alias("start", "distances")
        min_distance = array_min("distances")
        clusters = points.select("*", distances_by_start).groupBy(
            "start", array_position("distances", min_distance)
        )
        costs = np.zeros(len(candidates))
        for start_idx, position, cost, *mean in clusters.agg(
            F.sum(min_distance), *map(avg, FEATURES)
        ).collect():
            candidates[start_idx, position - 1] = np.round(mean, _ROUNDING_DIGITS)
            costs[start_idx] += cost
    return candidates[np.argmax(costs <= costs.min() * (1 + 10**-_ROUNDING_DIGITS))]


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array column of each row's squared distances to the centres."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - ({coordinate!r}D), 2)"
            for name, coordinate in zip(FEATURES, centre)
        )
        for centre in centres.tolist()
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _run_lloyd_iterations(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, int, bool]:
    """Run Lloyd's algorithm and return the centres, iteration count and whether it converged."""
    prev_centres = None
    for iteration in range(1, MAX_ITERATIONS + 1):
        cluster = _nearest_centre_index(centres)
        reassigned = (
            lit(True)
            if prev_centres is None
            else cluster != _nearest_centre_index(prev_centres)
        )
        stats = (
            points.groupBy(cluster.alias("cluster"))
            .agg(
                count("*").alias("size"),
                count_if(reassigned).alias("moved"),
                array(*map(avg, FEATURES)).alias("mean"),
            )
            .collect()
        )

        empty_clusters = set(range(len(centres))) - {row.cluster for row in stats}
        farthest_point = (
            _find_farthest_point(points, centres) if empty_clusters else None
        )
        if farthest_point:
            prev_centres, centres[min(empty_clusters)] = None, farthest_point
            continue
        if sum(row.moved for row in stats) <= CONVERGENCE_THRESHOLD * sum(
            row.size for row in stats
        ):
            return centres if prev_centres is None else prev_centres, iteration, True
        prev_centres = centres.copy()
        for row in stats:
            centres[row.cluster] = np.round(row.mean, _ROUNDING_DIGITS)
    return centres, MAX_ITERATIONS, False


def _find_farthest_point(
    points: DataFrame, centres: np.ndarray
) -> tuple[float, ...] | None:
    """Find the farthest point to reseed an empty cluster; None if every point lies on a centre."""
    min_distance = array_min(_squared_distances(centres))
    farthest = (
        points.filter(min_distance > 1e-15)
        .agg(F.max(struct(min_distance, *FEATURES)))
        .first()[0]
    )
    return farthest and farthest[1:]
