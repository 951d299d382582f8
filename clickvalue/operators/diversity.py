"""Exact distinct counts of locations, traffic sources and devices per visitor.

Collecting a set per visitor uses unbounded memory, and a regular distinct count shuffles a row
for every visitor and attribute. Since nearly all sessions have one of a few common values for
each attribute, those values are tracked in a bitmask computed in the main per-visitor
aggregation. Only rare values need a separate shuffle. The two counts sum to the exact result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import quoted, text_literal
from clickvalue.operators.joins import left_join
from clickvalue.operators.reshape import (
    with_expr_columns,
    count_distinct_by_key,
    get_top_k_per_group,
)

DIVERSITY_ATTRIBUTES = (
    "city",
    "country",
    "source_name",
    "medium",
    "channel",
    "browser",
    "operating_system",
)
DIVERSITY_FEATURES = (
    *(f"{name}_nunique" for name in DIVERSITY_ATTRIBUTES),
    "diversity_score",
)

# Usable bits in a 64-bit mask, excluding the sign bit and bit 0, which rare values map to.
MAX_COMMON_VALUES = 62

CommonValues = Mapping[str, Sequence[str | None]]


def get_common_values(category_counts: DataFrame) -> dict[str, list[str]]:
    """Return each attribute's most frequent values from ``attribute, category, sessions`` rows."""
    non_null_counts = category_counts.filter("category IS NOT NULL")
    sort_order = [F.desc("sessions"), "category"]
    top_rows = get_top_k_per_group(
        non_null_counts, ["attribute"], sort_order, MAX_COMMON_VALUES
    ).collect()
    common_values = {name: [] for name in DIVERSITY_ATTRIBUTES}
    for row in sorted(top_rows, key=lambda row: row.position):
        common_values.setdefault(row.attribute, []).append(row.category)
    return common_values


def build_common_count_exprs(common_values: CommonValues) -> dict[str, str]:
    """Build aggregates that count distinct common values; see ``with_diversity_features``."""
    return {
        f"{name}_nunique": f"bit_count(bit_or(shiftleft(1L, {_common_value_index_expr(name, common_values)}) DIV 2))"
        for name in DIVERSITY_ATTRIBUTES
    }


def with_diversity_features(
    visitors: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str],
    common_values: CommonValues,
    unbounded_attributes: Sequence[str] = DIVERSITY_ATTRIBUTES,
    prepartitioned: bool = False,
) -> DataFrame:
    """Add rare values to the distinct counts in ``visitors`` and sum them as ``diversity_score``.

    ``visitors`` must contain the aggregates from ``build_common_count_exprs``. Rare values are
    counted only for ``unbounded_attributes``. ``prepartitioned`` is passed to ``left_join``.
    """
    rare_exprs = {
        f"_rare_{name}": f"if({_common_value_index_expr(name, common_values)} = 0, {quoted(name)}, NULL)"
        for name in unbounded_attributes
    }
    if rare_exprs:
        visitors = left_join(
            visitors,
            count_distinct_by_key(sessions, keys, **rare_exprs),
            keys,
            prepartitioned,
        )
    count_exprs = {}
    for name in DIVERSITY_ATTRIBUTES:
        rare_count = (
            f"coalesce(_rare_{name}, 0)" if name in unbounded_attributes else "0"
        )
        count_exprs[f"{name}_nunique"] = (
            f"CAST(coalesce({name}_nunique, 0) + {rare_count} AS int)"
        )
    return with_expr_columns(
        visitors, **count_exprs, diversity_score=" + ".join(count_exprs)
    ).drop(*rare_exprs)


def _common_value_index_expr(attribute: str, common_values: CommonValues) -> str:
    """Build SQL for a value's 1-based index among the common values: 0 if rare, null if null."""
    literals = ", ".join(map(text_literal, common_values[attribute] or [None]))
    return f"CAST(array_position(array({literals}), {quoted(attribute)}) AS int)"
