"""Column statistics: shapes, missing cells, modes, quantiles and summaries.

Modes come from a value histogram, one row per distinct value with its
frequency. Exact quantiles are selected by brackets: values are counted in a
fixed number of cells, the cell that holds a wanted rank becomes the bracket of
the next count, and a cell of one value is the answer. Both aggregate before
they shuffle, so only counts move, a value held by a third of all rows costs one
count per task, and no task or driver ever holds a column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierscope.functions.text import is_missing

# Cells of equal width that a bracket of values is divided into, and up to how many values are counted one by one.
BRACKET_CELLS = 1 << 14
FEW_VALUES = 1 << 14
# Cells per doubling of a value in the first count, where no bracket is known yet: whole numbers up to 92 are told apart.
CELLS_PER_DOUBLING = 64

def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats counted) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def missing_profile(df: DataFrame, cols: list[str] | None = None, tokens: bool = True) -> DataFrame:
    """Missing cells per column, for columns that have any.

    A cell is missing when NULL or, with ``tokens``, a missing-value token.
    Columns: ``column_name``, ``missing_count``, ``missing_percent`` (unrounded,
    100 * missing / rows). One pass over the table whatever the column count.
    """
    cols = cols or df.columns
    test = is_missing if tokens else (lambda c: F.col(c).isNull())
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(test(c)).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "__rows",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ),
    )
    return stacked.filter(F.col("missing_count") > 0).select(
        "column_name",
        "missing_count",
        (F.lit(100.0) * F.col("missing_count") / F.col("__rows")).alias("missing_percent"),
    )


def missing_total(df: DataFrame) -> DataFrame:
    """One row: ``missing_cells``, the NULL cells over all columns and rows."""
    total = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0).cast("long"))
    return df.agg(total.cast("long").alias("missing_cells"))


def value_histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (column, non-NULL value): ``column_name``, ``value``, ``frequency``.

    The columns must share one type (cast beforehand). Map-side partial
    aggregation collapses repeats before the shuffle, which also absorbs hot
    values.
    """
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        )
    )
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def modes(hist: DataFrame) -> DataFrame:
    """Most frequent value per column of a histogram; the smallest wins a tie.

    Columns: ``column_name``, ``mode``, ``frequency``.
    """
    best = F.max_by(F.struct("value", "frequency"), F.struct("frequency", -F.col("value")))
    return hist.groupBy("column_name").agg(best.alias("b")).select(
        "column_name", F.col("b.value").alias("mode"), F.col("b.frequency").alias("frequency")
    )


def column_mode(df: DataFrame, col: str) -> tuple[float | None, int]:
    """(mode, frequency) of a numeric column's non-NULL values; (None, 0) if none."""
    rows = modes(value_histogram(df.select(F.col(col).cast("double").alias(col)), [col])).collect()
    if not rows:
        return None, 0
    return rows[0]["mode"], rows[0]["frequency"]


@dataclass(frozen=True)
class ColumnQuantiles:
    """Quantiles of one column; ``values`` is aligned with the requested probabilities."""

    count: int
    values: tuple[float | None, ...]


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo + (hi - lo) * frac if frac else lo


def _first_cell(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises, at most about 140,000 from zero; infinities and NaN stand alone."""
    size = F.floor(F.log2(F.abs(value)) * CELLS_PER_DOUBLING) + (1 << 17)
    finite = F.when(value > 0, size).when(value < 0, -size).otherwise(0)
    return F.when(F.isnan(value), 1 << 20).when(value == float("inf"), 1 << 19).when(value == float("-inf"), -(1 << 19)).otherwise(finite)


@dataclass(frozen=True)
class _Bracket:
    """Values of ``column`` from ``low`` to ``high``: how many there are, and how many are smaller."""

    column: str
    low: float
    high: float
    count: int
    smaller: int

    @property
    def single(self) -> bool:
        return self.low == self.high or math.isnan(self.low)

    def holds(self) -> Column:
        return (F.col("column_name") == self.column) & F.col("value").between(self.low, self.high)

    def cell(self) -> Column:
        """Divides the bracket; a value never lies in an earlier cell than a smaller one."""
        if self.count <= FEW_VALUES:
            return F.col("value")
        return F.floor((F.col("value") - self.low) / (self.high - self.low) * BRACKET_CELLS).cast("double")


def _count_cells(cells: DataFrame, smaller: list[int]) -> dict[str, list[_Bracket]]:
    """The occupied cells of each column in ascending order; bracket ``i`` starts after ``smaller[i]`` values."""
    counts = cells.groupBy("column_name", "bracket", "cell").agg(
        F.sum("frequency").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    found: dict[str, list[_Bracket]] = {}
    place = None
    for r in sorted(counts.collect(), key=lambda r: (r["column_name"], r["bracket"], math.isnan(r["cell"]), r["cell"])):
        if place != (r["column_name"], r["bracket"]):
            place, before = (r["column_name"], r["bracket"]), smaller[r["bracket"]]
        found.setdefault(r["column_name"], []).append(_Bracket(r["column_name"], r["low"], r["high"], r["n"], before))
        before += r["n"]
    return found


def exact_quantiles(values: DataFrame, probs: list[float]) -> dict[str, ColumnQuantiles]:
    """Linearly interpolated quantiles per column, however many values there are.

    ``values`` has ``column_name``, ``value`` (DOUBLE; NULL is ignored) and ``frequency``; a
    value may have several rows. Matches the usual definition (position
    ``(n - 1) * p`` between closest ranks). Columns without values are absent. Each pass
    counts the values in cells, first of the whole column, then of the cells
    where a wanted rank lies, until each of these holds one value. Columns of few
    distinct values take one pass, others mostly two.
    """
    values = values.where(F.col("value").isNotNull())
    cells = _count_cells(values.select("*", F.lit(0).alias("bracket"), _first_cell(F.col("value")).cast("double").alias("cell")), [0])
    sizes = {c: own[-1].smaller + own[-1].count for c, own in cells.items()}
    places = {c: [(n - 1) * p for p in probs] for c, n in sizes.items()}
    wanted = {(c, rank) for c, own in places.items() for x in own for rank in (math.floor(x), math.ceil(x))}
    picked: dict[tuple[str, int], float] = {}
    while True:
        at = {(c, rank): next(b for b in cells[c] if b.smaller <= rank < b.smaller + b.count) for c, rank in wanted}
        picked |= {k: b.low for k, b in at.items() if b.single}
        wanted = {k for k, b in at.items() if not b.single}
        if not wanted:
            break
        brackets = sorted({at[k] for k in wanted}, key=lambda b: (b.column, b.low))
        bracket, cell = F, F
        for i, b in enumerate(brackets):
            bracket, cell = bracket.when(b.holds(), i), cell.when(b.holds(), b.cell())
        inside = values.select("*", bracket.alias("bracket"), cell.alias("cell")).where(F.col("bracket").isNotNull())
        cells = _count_cells(inside, [b.smaller for b in brackets])
    return {
        c: ColumnQuantiles(
            sizes[c],
            tuple(_interpolate(picked[(c, math.floor(x))], picked[(c, math.ceil(x))], x - math.floor(x)) for x in own),
        )
        for c, own in places.items()
    }


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float], accuracy: int = 10_000) -> dict[str, ColumnQuantiles]:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    Each result is an actual value whose rank is within about ``n / accuracy``
    of the exact rank, at a fixed memory cost per task whatever the data size.
    """
    arr = F.array(*[F.lit(p) for p in probs])
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"n{i}"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"q{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        q = row[f"q{i}"]
        out[c] = ColumnQuantiles(row[f"n{i}"], tuple(q) if q is not None else tuple(None for _ in probs))
    return out


def quantiles(df: DataFrame, cols: list[str], probs: list[float], method: str = "exact") -> dict[str, ColumnQuantiles]:
    """Quantiles of numeric columns, ``method`` ``exact`` or ``approx``."""
    if method == "approx":
        return approx_quantiles(df, cols, probs)
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    found = exact_quantiles(df.select(F.inline(values)).withColumn("frequency", F.lit(1)), probs)
    empty = ColumnQuantiles(0, tuple(None for _ in probs))
    return {c: found.get(c, empty) for c in cols}


@dataclass(frozen=True)
class Fences:
    """Interquartile fences of one column."""

    column: str
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.k * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.k * (self.q3 - self.q1)


def iqr_fences(df: DataFrame, col: str, k: float = 1.5, method: str = "exact") -> Fences:
    """Q1, Q3 and the fences ``Q1 - k*IQR``, ``Q3 + k*IQR`` of a numeric column."""
    q = quantiles(df, [col], [0.25, 0.75], method)[col]
    return Fences(col, q.values[0], q.values[1], k)


def fences_frame(spark, fences: list[Fences]) -> DataFrame:
    """Fences as rows: ``column_name``, ``q1``, ``q3``, ``lower_fence``, ``upper_fence``."""
    return spark.createDataFrame(
        [(f.column, f.q1, f.q3, f.lower, f.upper) for f in fences],
        "column_name string, q1 double, q3 double, lower_fence double, upper_fence double",
    )


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("q25", T.DoubleType()),
        T.StructField("q50", T.DoubleType()),
        T.StructField("q75", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)


def describe_columns(df: DataFrame, cols: list[str], method: str = "exact") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column.

    The first pass computes the moments; the quartiles come from ``quantiles``.
    The result has one row per column, in ``cols`` order.
    """
    typed = df.select([F.col(c).cast("double").alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    moments = typed.agg(*aggs).first()
    probs = [0.25, 0.5, 0.75]
    qs = quantiles(typed, cols, probs, method)
    rows = []
    for i, c in enumerate(cols):
        q = qs[c].values
        rows.append(
            (c, moments[f"n{i}"], moments[f"mean{i}"], moments[f"std{i}"], moments[f"min{i}"], q[0], q[1], q[2], moments[f"max{i}"])
        )
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def value_ranges(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Min and max of each column in one pass; ``cols`` maps column to output stem."""
    aggs = []
    for c, stem in cols.items():
        aggs += [F.min(c).alias(f"min_{stem}"), F.max(c).alias(f"max_{stem}")]
    return df.agg(*aggs)


def count_unique(df: DataFrame, col: str, name: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: distinct non-NULL values of ``col``, exact or HyperLogLog++ estimate."""
    agg = F.approx_count_distinct(col, rsd) if approx else F.count_distinct(col)
    return df.agg(agg.cast("long").alias(name))
