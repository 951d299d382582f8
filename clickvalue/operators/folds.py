"""Sliding-window time folds and the labels derived from their target windows.

A fold is a feature window immediately followed by a target window; both are start-inclusive and
end-exclusive. Fold membership is computed from a session's day offset, so no join is needed.
If the step is shorter than the target window, adjacent folds share some purchases.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.dates import MICROS_PER_DAY, elapsed_days, format_month
from clickvalue.functions.expressions import aliased_columns, quoted
from clickvalue.operators.joins import left_join
from clickvalue.operators.reshape import with_expr_columns, select_columns
from clickvalue.schemas import MONTH_PARTITION_COLUMN

SPLITS = ("TRAIN", "VAL", "TEST")
FOLD_KEYS = ("fold", "visitor_id")
LABEL_COLUMNS = ("split_type", "target_revenue", "target_log_revenue", "bought")

# Below this many buyers, rates and calibration curves are unreliable.
LOW_BUYER_COUNT_THRESHOLD = 50


@dataclass(frozen=True)
class FoldSchedule:
    """Feature window length, target window length and step between folds, in days."""

    feature_days: int = 168
    target_days: int = 92
    step_days: int = 60

    def __post_init__(self) -> None:
        if min(self.feature_days, self.target_days, self.step_days) < 1:
            raise ValueError(f"Fold lengths must be positive, got {self}")

    @property
    def total_days(self) -> int:
        return self.feature_days + self.target_days


@dataclass(frozen=True)
class Folds:
    """The folds, numbered from 1, that fit in a session history.

    ``origin`` is the start of the history: epoch days if ``time_column`` is a date, otherwise
    epoch microseconds.
    """

    schedule: FoldSchedule
    count: int
    time_column: str
    on_dates: bool
    origin: int

    @property
    def train_count(self) -> int:
        return max(self.count - 2, 0)

    def split_type(self) -> Column:
        """Map ``fold`` to its split: the last is TEST, the second to last VAL, the rest TRAIN."""
        return F.expr(
            f"CASE {self.count} - fold WHEN 0 THEN 'TEST' WHEN 1 THEN 'VAL' ELSE 'TRAIN' END"
        )

    def bounds(self) -> dict[str, Column]:
        """Return ``feature_start``, ``feature_end`` and ``target_end`` for the ``fold`` column."""
        return {
            "feature_start": self._after(0),
            "feature_end": self._after(self.schedule.feature_days),
            "target_end": self._after(self.schedule.total_days),
        }

    def days_between(self, start: Column, end: Column) -> Column:
        """Return the number of whole days between two values of the time column's type."""
        return F.datediff(end, start) if self.on_dates else elapsed_days(start, end)

    def feature_sessions(self, sessions: DataFrame) -> DataFrame:
        """Return one row per session and ``fold`` whose feature window contains it."""
        return self._assign(sessions, self.schedule.feature_days)

    def all_sessions(self, sessions: DataFrame) -> DataFrame:
        """Return one row per session and ``fold`` that contains it, with an ``in_target`` flag."""
        feature_end = (
            f"(fold - 1) * {self.schedule.step_days} + {self.schedule.feature_days}"
        )
        assigned_df = self._assign(sessions, self.schedule.total_days)
        return with_expr_columns(assigned_df, in_target=f"{self._day} >= {feature_end}")

    def train_sessions(self, sessions: DataFrame) -> DataFrame:
        """Return the sessions in any TRAIN feature window, without repeating them per fold."""
        step_days = self.schedule.step_days
        window_days = self.schedule.feature_days
        end_day = (
            (self.train_count - 1) * step_days + window_days if self.train_count else 0
        )
        return self._within(sessions, end_day).filter(
            f"{self._day} % {step_days} < {window_days}"
        )

    @property
    def _day(self) -> str:
        """SQL expression for a session's offset from the origin, in whole days."""
        time_col = quoted(self.time_column)
        if self.on_dates:
            return f"(unix_date({time_col}) - {self.origin})"
        return f"((unix_micros({time_col}) - {self.origin}L) DIV {MICROS_PER_DAY})"

    def _time(self, day_offset: str | int) -> str:
        if self.on_dates:
            return f"date_from_unix_date({self.origin} + {day_offset})"
        return f"timestamp_micros({self.origin}L + ({day_offset}) * {MICROS_PER_DAY})"

    def _after(self, days: int) -> Column:
        return F.expr(self._time(f"(fold - 1) * {self.schedule.step_days} + {days}"))

    def _within(self, sessions: DataFrame, days: int) -> DataFrame:
        """Filter to the first ``days`` of the history, allowing partition and row group pruning."""
        start = F.expr(self._time(0))
        end = F.expr(self._time(days))
        if (
            self.time_column == "visit_date"
            and MONTH_PARTITION_COLUMN in sessions.columns
        ):
            partition_filter = F.col(MONTH_PARTITION_COLUMN).between(
                format_month(start), format_month(end)
            )
            sessions = sessions.filter(partition_filter)
        time_col = F.col(quoted(self.time_column))
        return sessions.filter((time_col >= start) & (time_col < end))

    def _assign(self, sessions: DataFrame, window_days: int) -> DataFrame:
        step_days = self.schedule.step_days
        first_fold = f"CAST(greatest(floor(({self._day} - {window_days}) / {step_days}) + 2, 1) AS int)"
        last_fold = f"CAST(least({self._day} DIV {step_days} + 1, {self.count}) AS int)"
        in_range_df = self._within(sessions, (self.count - 1) * step_days + window_days)
        return with_expr_columns(
            in_range_df.filter(f"{first_fold} <= {last_fold}"),
            fold=f"explode(sequence({first_fold}, {last_fold}))",
        )


def build_time_folds(
    sessions: DataFrame,
    schedule: FoldSchedule = FoldSchedule(),
    time_column: str = "visit_date",
    inclusive_end: bool = False,
    at_least: int = len(SPLITS),
) -> Folds:
    """Build sliding folds starting at the earliest date or timestamp in ``sessions``.

    A fold must end before the latest value, or may end on it with ``inclusive_end``. Raises
    ``ValueError`` if fewer than ``at_least`` folds fit.
    """
    is_date_column = dict(sessions.dtypes)[time_column] == "date"
    to_epoch, units_per_day = (
        (F.unix_date, 1) if is_date_column else (F.unix_micros, MICROS_PER_DAY)
    )
    min_time, max_time = sessions.agg(
        to_epoch(F.min(time_column)), to_epoch(F.max(time_column))
    ).first()
    fold_count = 0
    if min_time is not None:
        max_start_offset = (
            max_time
            - min_time
            - schedule.total_days * units_per_day
            - (0 if inclusive_end else 1)
        )
        fold_count = max(
            max_start_offset // (schedule.step_days * units_per_day) + 1, 0
        )
    if fold_count < at_least:
        raise ValueError(
            f"The history holds {fold_count} folds, but at least {at_least} are needed"
        )
    return Folds(schedule, fold_count, time_column, is_date_column, min_time or 0)


def count_fit_folds(train_folds: int) -> int:
    """Count the TRAIN folds used to fit a classifier (the earliest 80%); the rest calibrate it."""
    return train_folds * 4 // 5


def build_fold_calendar(sessions: DataFrame, folds: Folds) -> DataFrame:
    """Return each fold's window bounds, split, calibration role and session count per window."""
    session_counts_df = sessions.groupBy(folds.time_column).agg(
        *aliased_columns(n="count(*)")
    )
    fold_spine_df = sessions.sparkSession.range(
        1, folds.count + 1, numPartitions=1
    ).selectExpr("CAST(id AS int) AS fold", "false AS in_target", "0L AS n")
    fold_counts_df = select_columns(
        folds.all_sessions(session_counts_df), *fold_spine_df.columns
    ).unionByName(fold_spine_df)
    return fold_counts_df.groupBy("fold").agg(
        *aliased_columns(
            **folds.bounds(),
            split_type=folds.split_type(),
            calibration_role=f"""CASE WHEN fold <= {count_fit_folds(folds.train_count)} THEN 'fit'
                                      WHEN fold <= {folds.train_count} THEN 'calibrate' END""",
            feature_sessions="sum(if(in_target, 0, n))",
            target_sessions="sum(if(in_target, n, 0))",
        )
    )


def with_targets(
    visitors: DataFrame, sessions: DataFrame, folds: Folds, co_partitioned: bool = False
) -> DataFrame:
    """Label each ``(fold, visitor_id)`` row with the visitor's revenue in the target window.

    See ``left_join`` for ``co_partitioned``.
    """
    payments_df = folds.all_sessions(sessions.filter("revenue != 0")).filter(
        "in_target"
    )
    revenue_df = payments_df.groupBy(*FOLD_KEYS).agg(
        *aliased_columns(target_revenue="sum(revenue)")
    )
    labelled_df = with_expr_columns(
        left_join(visitors, revenue_df, FOLD_KEYS, co_partitioned).fillna(
            {"target_revenue": 0}
        ),
        split_type=folds.split_type(),
        target_log_revenue="log1p(greatest(target_revenue, 0))",
        bought="if(target_revenue > 0, 1, 0)",
    )
    non_key_columns = [name for name in visitors.columns if name not in FOLD_KEYS]
    return select_columns(labelled_df, *FOLD_KEYS, *LABEL_COLUMNS, *non_key_columns)


def fold_targets(sessions: DataFrame, folds: Folds) -> DataFrame:
    """Return labels for every visitor with a session in a fold's feature window."""
    return with_targets(
        folds.feature_sessions(sessions).select(*FOLD_KEYS).distinct(), sessions, folds
    )


def summarize_folds(labelled_df: DataFrame) -> DataFrame:
    """Return the size and class balance of each fold, and the positive class weight for training."""
    summary_df = labelled_df.groupBy("fold", "split_type").agg(
        *aliased_columns(
            visitors="count(*)",
            buyers="sum(bought)",
            buyer_rate="avg(bought)",
            mean_target="avg(target_log_revenue)",
            max_target="max(target_log_revenue)",
            few_buyers=f"sum(bought) < {LOW_BUYER_COUNT_THRESHOLD}",
        )
    )
    split_window = "OVER (PARTITION BY split_type)"
    weight_expr = f"sqrt(try_divide(sum(visitors - buyers) {split_window}, sum(buyers) {split_window}))"
    return with_expr_columns(
        summary_df, positive_weight=f"if(split_type = 'TRAIN', {weight_expr}, NULL)"
    )


def _overlap_counts_expr(in_a: str, in_b: str) -> str:
    return f"""named_struct(
        'in_a', count_if({in_a}),
        'in_b', count_if({in_b}),
        'in_both', count_if({in_a} AND {in_b}),
        'only_a', count_if({in_a} AND NOT {in_b}),
        'only_b', count_if({in_b} AND NOT {in_a}))"""


def count_id_overlap(
    df_a: DataFrame, df_b: DataFrame, key: str = "visitor_id"
) -> DataFrame:
    """Return one row counting the distinct ids in each DataFrame, in both and in only one."""
    tagged_df = df_a.select(key, *aliased_columns(side="1")).unionByName(
        df_b.select(key, *aliased_columns(side="2"))
    )
    membership_df = tagged_df.groupBy(key).agg(
        *aliased_columns(a="bool_or(side = 1)", b="bool_or(side = 2)")
    )
    return membership_df.agg(
        *aliased_columns(overlap=_overlap_counts_expr("a", "b"))
    ).select("overlap.*")


def count_split_overlap(labelled_df: DataFrame) -> DataFrame:
    """Count the visitors and buyers shared by each pair of splits."""
    population_filters = {"visitors": "true", "buyers": "bought = 1"}
    membership_exprs = {
        f"{population}_{split}": f"bool_or(split_type = '{split}' AND {condition})"
        for population, condition in population_filters.items()
        for split in SPLITS
    }
    pair_exprs = [
        f"('{population}', '{a}', '{b}', {_overlap_counts_expr(f'{population}_{a}', f'{population}_{b}')})"
        for population in population_filters
        for a, b in combinations(SPLITS, 2)
    ]
    membership_df = labelled_df.groupBy("visitor_id").agg(
        *aliased_columns(**membership_exprs)
    )
    return (
        membership_df.agg(*aliased_columns(pairs=f"array({', '.join(pair_exprs)})"))
        .selectExpr("inline(pairs) AS (population, split_a, split_b, overlap)")
        .select("population", "split_a", "split_b", "overlap.*")
    )
