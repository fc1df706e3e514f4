"""The pricing formula and other monetary calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, rint

from tillwise.functions import ColumnOrName, to_column
from tillwise.functions.literals import array_literal

# The assumed margin, the seasonal price curve, and the rounding increment for billed amounts.
MARGIN_RATE = 0.25
SEASONALITY_AMPLITUDE = 0.4
SEASONALITY_PHASE = 3
BILLING_INCREMENT = 1000


def estimated_margin(revenue: ColumnOrName, rate: float = MARGIN_RATE) -> Column:
    """Estimate margin as a fixed fraction of revenue."""
    return to_column(revenue) * rate


def seasonal_factor(
    month: ColumnOrName,
    amplitude: float = SEASONALITY_AMPLITUDE,
    phase: float = SEASONALITY_PHASE,
) -> Column:
    """Return the seasonal multiplier ``1 + amplitude * sin((month - phase) * pi / 6)``.

    The defaults give 1.4 in June and 0.6 in December. The twelve factors are precomputed in a
    lookup table to avoid evaluating the sine per row.
    """
    factors = (
        1 + amplitude * math.sin((m - phase) * math.pi / 6) for m in range(1, 13)
    )
    return get(array_literal(factors, "double"), to_column(month) - 1)


def discounted_amount(
    price: ColumnOrName = "base_price",
    quantity: ColumnOrName = "quantity",
    discount: ColumnOrName = "discount_pct",
) -> Column:
    """Compute ``price * quantity * (1 - discount)`` in doubles to avoid integer overflow."""
    return (
        to_column(price).cast("double")
        * to_column(quantity)
        * (1 - to_column(discount))
    )


def expected_revenue() -> Column:
    """Compute unrounded revenue by applying the pricing formula to a transaction's columns."""
    return discounted_amount() * seasonal_factor(F.month("date"))


def net_revenue(
    price: ColumnOrName,
    quantity: ColumnOrName,
    discount: ColumnOrName,
    factor: ColumnOrName,
) -> Column:
    """Apply the discount and seasonal factor, then round half-even to the nearest thousand."""
    amount = discounted_amount(price, quantity, discount) * to_column(factor)
    return rint(amount / BILLING_INCREMENT) * BILLING_INCREMENT + 0.0


def refund_amount(revenue: ColumnOrName) -> Column:
    """Return the negated absolute amount. Null and zero yield ``0.0``, never ``-0.0``."""
    return 0.0 - F.abs(coalesce(to_column(revenue), lit(0.0)))
