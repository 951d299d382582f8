"""Revenue expressions. Amounts are stored in micro-units so that sums are exact in any order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickvalue.functions.expressions import ColumnOrName, as_column

MICROS_PER_DOLLAR = 1e6


def to_usd(micros: ColumnOrName) -> Column:
    """Convert micro-units to dollars."""
    return as_column(micros) / MICROS_PER_DOLLAR


def log_revenue(amount: ColumnOrName) -> Column:
    """Return ``ln(1 + amount)``, or null for a negative amount (a refund)."""
    return F.when(as_column(amount) >= 0, F.log1p(amount))


def expected_usd(
    purchase_prob: ColumnOrName, buyer_log_revenue: ColumnOrName
) -> Column:
    """Compute expected dollars from purchase probability and a buyer's predicted log revenue."""
    return to_usd(F.expm1(buyer_log_revenue) * as_column(purchase_prob))
