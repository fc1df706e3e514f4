"""Resample sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Among the sampling rates that give each source its target word count, those closest in relative
entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one tilt per
source. The tilts minimize a convex dual and are solved by Newton's method. Each iteration is one
aggregation over cells, the groups of documents with the same source and size. This affects as few
documents as possible: downsampling drops the longest first, and upsampling repeats them first.

Only built-in Spark expressions are used, and the texts are not shuffled as long as the cell table
is small enough to broadcast.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    when,
)

from tillwise.functions.draws import DEFAULT_SEED, uniform_random
from tillwise.llm.frames import pack, with_tiebreaker, unpack
from tillwise.operators.running import number_rows, with_running_columns
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize, release_materialized
from tillwise.sources.tables import create_constant_table

type Source = str | None
type Weights = Mapping[Source, float]

# One row per source is collected to the driver and broadcast, so the number of sources is capped.
MAX_SOURCES = 100_000
MAX_COPIES = 3
MAX_ITERATIONS = 100
RELATIVE_TOLERANCE = 1e-7

_CELL_KEYS = ["source", "size"]
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Tilts that give every document with at least one word the maximum rate, or a rate of zero.
_TAKE_ALL, _TAKE_NONE = 50.0, -1000.0


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = DEFAULT_SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times to sample each document so that source word counts follow ``weights``.

    ``weights`` maps sources to weights, or builds that mapping from the sorted sources (null last).
    The mix has ``share`` times the word count of ``docs``, allocated by `compute_source_targets`.
    Adds ``size`` (the number of tokens split on ASCII whitespace), the source's ``source_size`` and
    ``target``, the document's sampling ``rate``, and ``copies``, the rate rounded down or up. Each
    source is within about half its longest document of its target, and results are deterministic.

    Null is treated as a regular source, and sources without a weight get weight 0. Null or empty
    text has size 0 and is sampled once; long texts are counted in full. Ties in size are broken by
    a random draw keyed on the id, or on the text if the id is null. Duplicate rows and ids count as
    separate documents, and only as many of them are rounded up as the target requires. Empty input
    returns an empty DataFrame.
    """
    text = col(text_col).cast("string")
    rows = pack(
        docs,
        # Wrap the source in an array to make the join key null-safe.
        source=array(col(source_col).cast("string")),
        size=regexp_count(coalesce(text, lit("")), lit(_TOKEN_PATTERN)).cast("bigint"),
        draw=uniform_random(coalesce(col(id_col).cast("string"), text), "mix", seed),
    )
    draws_df = materialize(
        rows.groupBy(*_CELL_KEYS, "draw").agg(count("*").alias("repeats"))
    )
    cells_df = materialize(
        draws_df.groupBy(_CELL_KEYS).agg(F.sum("repeats").alias("docs"))
    )
    sizes = _collect_source_sizes(cells_df)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, weights, share * sum(sizes.values()), max_copies
    )
    tilts = _solve_tilts(cells_df, sizes, targets, max_copies)

    source_stats = (
        [[source], sizes[source], targets[source], tilts[source]] for source in sizes
    )
    schema = {"source_size": "bigint", "target": "double", "tilt": "double"}
    rates_df = _join_source_values(cells_df, source_stats, schema).withColumn(
        "rate", _rate(max_copies)
    )
    cutoffs_df = _compute_rounding_cutoffs(rates_df, draws_df)
    release_materialized(draws_df, cells_df)
    return unpack(
        _assign_copies(rows, cutoffs_df),
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output ``copies`` times."""
    rows = pack(mixed_df, copies="copies")
    return rows.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, total: float, max_copies: int
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, capping each source at ``max_copies`` times its size.

    Any shortfall from a capped source is redistributed to the others, also by weight.
    """
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in sizes}
    if (
        total < 0
        or max_copies < 1
        or any(weight < 0 for weight in exact_weights.values())
    ):
        raise ValueError(
            "weights and share must not be negative, and max_copies at least 1"
        )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, sizes), key=lambda s: sizes[s] / exact_weights[s]
    ):
        target = min(
            remaining_words * exact_weights[source] / remaining_weight,
            max_copies * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def _collect_source_sizes(cells_df: DataFrame) -> dict[Source, int]:
    totals_df = cells_df.groupBy(col("source")[0]).agg(F.sum(col("size") * col("docs")))
    sizes = totals_df.limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources at most; group them first"
        )
    return dict(sorted(sizes, key=lambda row: (row[0] is None, row[0])))


def _join_source_values(
    cells_df: DataFrame, values, schema: Mapping[str, str]
) -> DataFrame:
    lookup_df = create_constant_table(
        cells_df.sparkSession, values, source="array<string>", **schema
    )
    return cells_df.join(broadcast(lookup_df), "source")


def _rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


@dataclass
class _TiltSolver:
    """Root-finding state for one source: its current tilt and a bracket around the solution."""

    target: float
    low: float
    high: float
    tilt: float = 0.0

    def advance(self, words: float, curvature: float) -> None:
        """Take a Newton step, falling back to bisection if it would leave the bracket.

        The dual's gradient is ``words - target``. Solving in log space gives the same root in
        fewer iterations, because the rates are exponential.
        """
        if words < self.target:
            self.low = self.tilt
        else:
            self.high = self.tilt
        step = (
            math.log(self.target / words) * words / curvature if curvature else math.inf
        )
        in_bracket = self.low < self.tilt + step < self.high
        # Round off the last digits so that floating-point summation order does not change the result.
        self.tilt = float(
            f"{self.tilt + step if in_bracket else (self.low + self.high) / 2:.9e}"
        )


def _solve_tilts(
    cells_df: DataFrame, sizes: Mapping[Source, int], targets: Weights, max_copies: int
) -> dict[Source, float]:
    """Solve for each source's tilt. Sources are disjoint, so the dual's Hessian is diagonal."""
    tilts, solvers = {}, {}
    for source, target in targets.items():
        if 0 < target < max_copies * sizes[source]:
            bound = 2 * abs(math.log(target / sizes[source]))
            solvers[source] = _TiltSolver(target, -bound, bound)
        else:
            tilts[source] = _TAKE_ALL if target else _TAKE_NONE

    expected_words = col("docs") * col("size") * _rate(max_copies)
    derivative = when(
        _rate(max_copies) < max_copies, expected_words * col("size")
    ).otherwise(0.0)
    for _ in range(MAX_ITERATIONS):
        if not solvers:
            return tilts
        current_tilts = ([[source], solver.tilt] for source, solver in solvers.items())
        by_source = _join_source_values(
            cells_df, current_tilts, {"tilt": "double"}
        ).groupBy("source")
        for (source,), words, curvature in by_source.agg(
            F.sum(expected_words), F.sum(derivative)
        ).collect():
            if math.isclose(
                words, targets[source], rel_tol=RELATIVE_TOLERANCE, abs_tol=0.5
            ):
                tilts[source] = solvers.pop(source).tilt
            else:
                solvers[source].advance(words, curvature)
    raise ArithmeticError(f"the rates of {len(solvers)} sources did not converge")


def _compute_rounding_cutoffs(rates_df: DataFrame, draws_df: DataFrame) -> DataFrame:
    """Return the materialized cells with ``last_draw``, the highest draw that is rounded up.

    If several documents tie at the cutoff, as duplicate rows do, ``spare`` of them are surplus.

    Within a source, fractional copies are carried over from longer to shorter documents, so
    rounding errors cancel. A source of n words has at most ``sqrt(2 * n) + 1`` cells.
    """
    longest_first = Window.partitionBy("source").orderBy(desc("size"))
    cumulative_extra = F.round(
        F.sum(col("docs") * (col("rate") % 1)).over(longest_first)
    ).cast("bigint")
    extra_copies = col("owed") - lag("owed", default=0).over(longest_first)
    cells_df = materialize(
        rates_df.withColumn("owed", cumulative_extra).withColumn(
            "extra", least(extra_copies, "docs")
        )
    )
    ranked_df = with_running_columns(
        draws_df, _CELL_KEYS, ["draw"], sums={"rank": "repeats"}
    )
    boundary_df = join_lookup(ranked_df, cells_df, _CELL_KEYS, row_key="draw").filter(
        "greatest(extra, 1) BETWEEN rank - repeats + 1 AND rank"
    )
    cutoff_exprs = (
        "if(extra > 0, draw, NULL) AS last_draw",
        "if(extra > 0, rank - extra, 0) AS spare",
    )
    cutoffs_df = materialize(
        boundary_df.selectExpr(
            *_CELL_KEYS, "source_size", "target", "rate", *cutoff_exprs
        )
    )
    release_materialized(cells_df)
    return cutoffs_df


def _assign_copies(rows: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Join the packed rows to their cell from `_compute_rounding_cutoffs` and add ``copies``."""
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    mixed_df = join_lookup(rows, cutoffs_df, _CELL_KEYS, row_key="draw")
    mixed_df = mixed_df.withColumn("copies", (floor("rate") + extra_copy).cast("int"))
    if cutoffs_df.filter("spare > 0").isEmpty():
        return mixed_df
    is_tied = expr("spare > 0 AND draw = last_draw")
    tied_df = number_rows(
        with_tiebreaker(mixed_df.filter(is_tied)), _CELL_KEYS, ["serial"], "rank"
    )
    tied_df = tied_df.withColumn("copies", expr("copies - int(rank <= spare)"))
    return mixed_df.filter(~is_tied).unionByName(tied_df.drop("serial", "rank"))
