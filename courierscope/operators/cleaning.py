"""Cleaning of the raw order export.

The recipe runs in a fixed order, because each step changes what the next
one sees (missing rows are dropped and the mode imputed before coercion,
fences are measured before deduplication and range checks):

1. drop rows with no ``multiple_deliveries``;
2. fill missing ``vehicle_condition`` with the mode of the kept rows;
3. coerce numbers and the order date;
4. keep ages within their interquartile fences, then times within fences
   measured on the age survivors;
5. deduplicate whole rows;
6. keep ``0 < age <= 100``, ``rating > 0`` and ``time > 0``.

The statistics of steps 2 and 4 are computed by small aggregate jobs that read
only the columns they need, and enter the final plan as literals, so the
cleaning plan itself is a single scan, filter and deduplicating shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.columns import DATE_COLUMNS, NUMERIC_COLUMNS, ORDER_COLUMNS
from courierscope.functions.text import is_missing, normalize_missing, parse_day_month_year, to_number
from courierscope.operators import stats

#: Rows that one task compares when equal rows are removed: less than a hundred megabytes of orders.
TASK_ROWS = 100_000


def normalize_missing_tokens(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace missing-value tokens by NULL in ``cols`` (default: all); other text untouched."""
    cols = set(cols or df.columns)
    return df.select([normalize_missing(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert text columns to DOUBLE, junk to NULL."""
    cols = set(cols)
    return df.select([to_number(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def impute_with(raw_text: Column, fill: float | None) -> Column:
    """Missing text (NULL or a missing token) gets ``fill``; other text its number, or NULL when junk."""
    return F.when(is_missing(raw_text), F.lit(fill).cast("double")).otherwise(to_number(raw_text))


def within(c: Column | str, lower: float | None, upper: float | None) -> Column:
    """Inclusive range test; NULL values and NULL bounds fail."""
    c = F.col(c) if isinstance(c, str) else c
    if lower is None or upper is None:
        return F.lit(False)
    return F.coalesce(c.between(F.lit(float(lower)), F.lit(float(upper))), F.lit(False))


def filter_iqr(df: DataFrame, value: Column | str, k: float = 1.5, method: str = "exact") -> tuple[DataFrame, stats.Fences]:
    """Keep rows whose ``value`` lies within its interquartile fences.

    ``value`` may be an expression (such as a coercion of a text column); the
    fences are measured over its non-NULL values in ``df``. Returns the
    filtered rows and the fences used.
    """
    expr = F.col(value) if isinstance(value, str) else value
    fences = stats.iqr_fences(df.select(expr.alias("__v")), "__v", k, method)
    return df.filter(within(expr, fences.lower, fences.upper)), fences


def valid_ranges() -> Column:
    """``0 < age <= 100``, ``rating > 0`` and ``time > 0``, NULL failing."""
    age, rating, time = F.col("courier_age"), F.col("courier_rating"), F.col("time_taken_min")
    rule = (age > 0) & (age <= 100) & (rating > 0) & (time > 0)
    return F.coalesce(rule, F.lit(False))


def last_step_counts() -> list[Column]:
    """Aggregates over deduplicated rows: how many there are, and how many pass the range checks."""
    return [F.count(F.lit(1)).alias("deduplicated"), F.count_if(valid_ranges()).alias("validated")]


def typed_orders(raw: DataFrame, vehicle_mode: float | None) -> DataFrame:
    """Steps 2 and 3 on raw text: impute vehicle condition, coerce numbers and dates.

    No missing-value token is a number or a date, so numeric and date columns
    are parsed straight from the raw text; only text columns need the tokens
    turned into NULL.
    """
    out = []
    for c in ORDER_COLUMNS:
        if c == "vehicle_condition":
            out.append(impute_with(F.col(c), vehicle_mode).alias(c))
        elif c in NUMERIC_COLUMNS:
            out.append(to_number(c).alias(c))
        elif c in DATE_COLUMNS:
            out.append(parse_day_month_year(c).alias(c))
        else:
            out.append(normalize_missing(c).alias(c))
    return raw.select(out)


def distinct_rows(df: DataFrame, rows: int) -> DataFrame:
    """One of each group of equal rows, NULL equal to NULL.

    ``rows`` says about how many there are. Each task gets about ``TASK_ROWS``, so that its memory
    doesn't grow with the table.
    """
    tasks = -(-rows // TASK_ROWS)
    return (df.repartition(tasks, *df.columns) if tasks > 1 else df).dropDuplicates()


@dataclass
class CleaningPlan:
    """The cleaning of one raw table: its statistics and the DataFrames of each step."""

    raw: DataFrame
    kept: DataFrame
    vehicle_mode: float | None
    vehicle_mode_frequency: int
    age_fences: stats.Fences
    typed: DataFrame
    age_filtered: DataFrame
    time_fences: stats.Fences
    time_filtered: DataFrame
    deduplicated: DataFrame
    clean: DataFrame
    method: str = "exact"
    last_counts: dict[str, int] | None = None
    _funnel: list[tuple[int, str, int, int]] | None = field(default=None, repr=False)

    def funnel(self) -> list[tuple[int, str, int, int]]:
        """(step_no, step, rows_after, rows_removed) for the six steps.

        Counts up to the second fence come from one aggregate over three raw
        columns. The last two were observed while the clean table was written,
        else they take one pass over the deduplicated rows.
        """
        if self._funnel is None:
            counts = self._count_steps()
            last = self.last_counts or self.deduplicated.agg(*last_step_counts()).first().asDict()
            steps = [
                ("raw", counts["raw"]),
                ("missing_dropped", counts["kept"]),
                ("age_filtered", counts["age"]),
                ("time_filtered", counts["time"]),
                ("deduplicated", last["deduplicated"]),
                ("validated", last["validated"]),
            ]
            out, prev = [], None
            for i, (name, n) in enumerate(steps):
                out.append((i, name, n, 0 if prev is None else prev - n))
                prev = n
            self._funnel = out
        return self._funnel

    def _count_steps(self) -> dict[str, int]:
        md = ~is_missing("multiple_deliveries")
        age_ok = within(to_number("courier_age"), self.age_fences.lower, self.age_fences.upper)
        time_ok = within(to_number("time_taken_min"), self.time_fences.lower, self.time_fences.upper)
        row = self.raw.agg(
            F.count(F.lit(1)).alias("raw"),
            F.count_if(md).alias("kept"),
            F.count_if(md & age_ok).alias("age"),
            F.count_if(md & age_ok & time_ok).alias("time"),
        ).first()
        return row.asDict()


def cleaning_profile(raw: DataFrame) -> DataFrame:
    """Frequencies of (kept, age, time, vehicle condition) combinations over the raw rows.

    ``kept`` tells whether the row survives the missing-deliveries drop; the
    other three are the coerced numbers (NULL when missing or junk). Every
    statistic the cleaning needs (the mode and both sets of fences) is an exact
    function of this table, so one
    grouped pass over three raw columns replaces a pass per statistic. Map-side
    combining keeps it to the distinct combinations, typically a few thousand.
    """
    return raw.groupBy(
        (~is_missing("multiple_deliveries")).alias("kept"),
        to_number("courier_age").alias("age"),
        to_number("time_taken_min").alias("time"),
        to_number("vehicle_condition").alias("vc"),
    ).agg(F.count(F.lit(1)).alias("frequency"))


def _profile_fences(profile: DataFrame, column: str, name: str, k: float) -> stats.Fences:
    values = profile.select(F.lit(name).alias("column_name"), F.col(column).alias("value"), "frequency")
    q = stats.exact_quantiles(values, [0.25, 0.75]).get(name)
    return stats.Fences(name, *(q.values if q else (None, None)), k)


def _statistics_of_profile(profile: DataFrame, k: float) -> tuple[int, tuple[float | None, int], stats.Fences, stats.Fences]:
    """Number of kept rows, vehicle mode with its frequency, and both fences, from the cleaning profile."""
    on_kept = profile.filter(F.col("kept"))
    conditions = on_kept.rollup("vc").agg(F.sum("frequency").alias("n"), F.grouping("vc").alias("whole"))
    found = conditions.filter("whole = 1 or vc is not null").orderBy(F.desc("whole"), F.desc("n"), "vc").take(2)
    rows = found[0]["n"] if found else 0
    mode = (found[1]["vc"], found[1]["n"]) if len(found) > 1 else (None, 0)
    age_fences = _profile_fences(on_kept, "age", "courier_age", k)
    passed_age = on_kept.filter(within("age", age_fences.lower, age_fences.upper))
    return rows, mode, age_fences, _profile_fences(passed_age, "time", "time_taken_min", k)


def plan_cleaning(raw: DataFrame, method: str = "exact", k: float = 1.5) -> CleaningPlan:
    """Measure the cleaning statistics of ``raw`` and build the cleaning plan.

    ``raw`` has the 20 order columns as text. With ``method`` ``exact`` the
    statistics come from the cleaning profile; ``approx`` measures the fences
    from quantile sketches in two passes instead, for inputs whose profile
    would be as large as the table itself.
    """
    raw = raw.select(ORDER_COLUMNS)
    kept = raw.filter(~is_missing("multiple_deliveries"))
    if method == "exact":
        profile = cleaning_profile(raw).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, (vehicle_mode, vehicle_freq), age_fences, time_fences = _statistics_of_profile(profile, k)
        finally:
            profile.unpersist()
    else:
        rows = kept.count()
        probe = kept.select(
            to_number("courier_age").alias("courier_age"), to_number("vehicle_condition").alias("vehicle_condition")
        )
        vehicle_mode, vehicle_freq = stats.column_mode(probe, "vehicle_condition")
        age_fences = stats.iqr_fences(probe, "courier_age", k, "approx")
        time_fences = None

    typed = typed_orders(kept, vehicle_mode)
    age_filtered = typed.filter(within("courier_age", age_fences.lower, age_fences.upper))
    if time_fences is None:
        time_fences = stats.iqr_fences(age_filtered.select("time_taken_min"), "time_taken_min", k, "approx")
    time_filtered = age_filtered.filter(within("time_taken_min", time_fences.lower, time_fences.upper))
    deduplicated = distinct_rows(time_filtered, rows)
    clean = deduplicated.filter(valid_ranges())
    return CleaningPlan(
        raw=raw,
        kept=kept,
        vehicle_mode=vehicle_mode,
        vehicle_mode_frequency=vehicle_freq,
        age_fences=age_fences,
        typed=typed,
        age_filtered=age_filtered,
        time_fences=time_fences,
        time_filtered=time_filtered,
        deduplicated=deduplicated,
        clean=clean,
        method=method,
    )


def clean_orders(raw: DataFrame, method: str = "exact") -> DataFrame:
    """The clean order table of ``raw`` (20 typed columns)."""
    return plan_cleaning(raw, method).clean


FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("step_no", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
    ]
)
