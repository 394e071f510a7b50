"""The stratification operator behind every summary report.

``stratify`` groups rows by optional ``by`` columns (the client, say) and one or more
stratum keys, and adds one total row per ``by`` group, in a single aggregation:
``GROUPING SETS ((by, keys), (by))``.  Spark evaluates it as one scan, an ``Expand``,
a partial (map-side) hash aggregate, one shuffle of the partial results and a final
aggregate, so a client holding a large share of the rows costs no more than its
partial aggregates.

Semantics shared by all reports:

* A row whose key is null has no stratum.  It appears in no stratum and is masked
  out of the total row's counts and sums, but it still counts in the total row's
  means and medians (they are computed over every input row of the group).
* Sums of no values are 0; means and medians of no values are null.
* Shares divide a stratum's value by its group's total-row value; ratios divide two
  measures of the same row, so the total row's ratios come from its own sums.

Rows may stand for one account each or, as ``acctstrata.operators.counted`` makes them,
for many; the result is the same.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctstrata.config import TOTAL_LABEL
from acctstrata.functions.expr import round_even, safe_ratio
from acctstrata.operators.counted import ROWS, is_counted, number_of, sum_of_values
from acctstrata.operators.quantiles import median_of_counts

HAS_KEY = "_has_key"
IS_TOTAL = "is_total"


@dataclass(frozen=True)
class Measure:
    """One aggregate of a stratified summary.

    kind is one of ``count`` (non-null values, of rows meeting ``predicate`` if there is
    one), ``sum``, ``count_if`` (rows meeting ``predicate``), ``mean``, ``median`` (exact,
    interpolated) or ``approx_median``. Counts and sums are masked to rows with a stratum;
    means and medians are not.
    """

    name: str
    kind: str
    column: str | None = None
    digits: int | None = None
    predicate: Column | None = None
    accuracy: int = 10000

    def input_columns(self, counted: bool = False) -> list[str]:
        """The columns it reads, from accounts or from counted strata."""
        if not counted:
            return [self.column] if self.column else []
        if self.kind in ("median_in_memory", "approx_median"):
            return [self.column, ROWS]
        parts = {"count": [number_of], "sum": [sum_of_values], "mean": [number_of, sum_of_values]}
        return [part(self.column) for part in parts.get(self.kind, [])] or [ROWS]

    def aggregate(self, counted: bool = False) -> Column:
        chosen = F.col(HAS_KEY)
        if self.predicate is not None:
            chosen = chosen & F.coalesce(F.col(f"_pred_{self.name}"), F.lit(False))
        c = F.col(self.column) if self.column else None
        if self.kind in ("count", "count_if") and counted:
            number = F.col(number_of(self.column) if self.kind == "count" else ROWS)
            out = F.coalesce(F.sum(F.when(chosen, number)), F.lit(0))
        elif self.kind == "count":
            out = F.count(F.when(chosen, c))
        elif self.kind == "count_if":
            out = F.count_if(chosen)
        elif self.kind == "sum":
            out = F.coalesce(F.sum(F.when(chosen, F.col(sum_of_values(self.column)) if counted else c)), F.lit(0))
        elif self.kind == "mean":
            mean = safe_ratio(F.sum(sum_of_values(self.column)), F.sum(number_of(self.column))) if counted else F.avg(c)
            out = round_even(mean, self.digits)
        elif self.kind == "median_in_memory":
            out = round_even(F.percentile(c, F.lit(0.5), F.col(ROWS)) if counted else F.median(c), self.digits)
        elif self.kind == "approx_median" and not counted:
            out = F.percentile_approx(c, 0.5, self.accuracy).cast("double")
        else:
            raise ValueError(f"unknown measure kind {self.kind!r}")
        return out.alias(self.name)


def count_of(name: str, column: str) -> Measure:
    return Measure(name, "count", column)


def sum_of(name: str, column: str) -> Measure:
    return Measure(name, "sum", column)


def count_where(name: str, predicate: Column, column: str | None = None) -> Measure:
    """Rows that meet ``predicate``, or only those with a value in ``column``."""
    return Measure(name, "count" if column else "count_if", column, predicate=predicate)


def mean_of(name: str, column: str, digits: int | None = None) -> Measure:
    return Measure(name, "mean", column, digits)


def median_of(name: str, column: str, digits: int | None = None, few_values: bool = False) -> Measure:
    """Exact interpolated median.

    With ``few_values`` (a column with a small value domain, such as a monthly deposit
    count) Spark's ``median`` aggregate is used: its per-group state is a value ->
    count map, bounded by the domain.  Otherwise the counting method of
    ``acctstrata.operators.quantiles`` keeps every task's state bounded.
    """
    return Measure(name, "median_in_memory" if few_values else "median", column, digits)


def approx_median_of(name: str, column: str, accuracy: int = 10000) -> Measure:
    return Measure(name, "approx_median", column, accuracy=accuracy)


def optional_measures(df: DataFrame, measures) -> list:
    """The measures whose input column exists in ``df`` (fields some layouts lack)."""
    return [m for m in measures if m.column is None or m.column in df.columns]


@dataclass(frozen=True)
class Share:
    """A measure as a percentage of its group's total: ``x / total * 100``.

    ``on_zero_total`` is the strata's value when the total is 0 (null by default).
    ``floor_total`` divides by ``max(total, 1)`` instead.  The total row holds
    ``total_value``, or ``total_value_if_zero`` when its total is 0 and that is set.
    """

    name: str
    of: str
    digits: int | None = 2
    on_zero_total: float | None = None
    floor_total: bool = False
    total_value: float = 100.0
    total_value_if_zero: float | None = None


@dataclass(frozen=True)
class Ratio:
    """``num / den * scale`` of the same row, rounded; ``on_zero`` when den is 0."""

    name: str
    num: str
    den: str
    scale: float = 1.0
    digits: int | None = None
    on_zero: float | None = 0.0


def _total_col(of: str) -> str:
    return f"_group_total_{of}"


def _share(s: Share) -> Column:
    x = F.col(s.of).cast("double")
    total = F.col(_total_col(s.of)).cast("double")
    if s.floor_total:
        value = round_even(x / F.greatest(total, F.lit(1.0)) * F.lit(100.0), s.digits)
    else:
        value = safe_ratio(x, total, 100.0, s.on_zero_total, s.digits)
    total_row = F.lit(float(s.total_value))
    if s.total_value_if_zero is not None:
        total_row = F.when(total > 0, total_row).otherwise(F.lit(float(s.total_value_if_zero)))
    return F.when(F.col(IS_TOTAL), total_row).otherwise(value).alias(s.name)


def _with_medians(grouped, rows, by, keys, medians, total) -> DataFrame:
    """Join exact medians of ``rows``' values onto the summary rows.

    Values are counted per stratum once; the total row's counts are sums of these.
    """
    key_names = [k for k, _ in keys]
    group = [*by, *key_names, "_tot"]
    out = grouped
    number = F.col(ROWS) if is_counted(rows) else F.lit(1)
    for m in medians:
        values = rows.select(*by, *[expr.alias(k) for k, expr in keys], F.col(m.column).cast("double").alias("_v"), number.alias("_k"))
        counts = values.where(F.col("_v").isNotNull()).groupBy(*by, *key_names, "_v").agg(F.sum("_k").alias("_k"))
        sets = [[*by, *key_names, "_v"]] + ([[*by, "_v"]] if total else [])
        counts = counts.groupingSets(sets, *by, *key_names, "_v").agg(
            F.sum("_k").alias("_c"), (F.grouping(key_names[0]) == 1).alias("_tot"))
        med = median_of_counts(counts, group, m.name)
        med = med.select(*[F.col(c).alias(f"_m_{c}") for c in group],
                         round_even(F.col(m.name), m.digits).alias(m.name))
        on = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in [*by, *key_names]]
        on.append(F.col(IS_TOTAL) == F.col("_m__tot"))
        out = out.join(med, on=reduce(lambda a, b: a & b, on), how="left").drop(*[f"_m_{c}" for c in group])
    return out


def stratify(
    df: DataFrame,
    by,
    keys,
    measures,
    derived=(),
    *,
    columns=None,
    total_labels=None,
    total: bool = True,
    values: DataFrame | None = None,
) -> DataFrame:
    """Summary of ``df`` per ``by`` group and stratum, plus one total row per group.

    ``keys`` is a list of ``(name, Column)`` stratum keys.  ``measures`` are
    ``Measure`` aggregates; ``derived`` are ``Share`` and ``Ratio`` columns computed
    from them in order.  On the total row each string key holds its entry of
    ``total_labels`` (by default the first key holds 'Grand Total' and the others
    null).  The output has ``by``, the keys, ``is_total`` and the measures, or
    exactly ``columns`` when given. Medians come from ``values``, by default ``df``.
    """
    by = list(by)
    keys = list(keys)
    key_names = [k for k, _ in keys]
    if total_labels is None:
        total_labels = {key_names[0]: TOTAL_LABEL}
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_names])
    counted = is_counted(df)
    medians = [m for m in measures if m.kind == "median"]
    inputs = sorted({c for m in measures if m.kind != "median" for c in m.input_columns(counted)})
    preds = [m.predicate.alias(f"_pred_{m.name}") for m in measures if m.predicate is not None]
    base = df.select(
        *[F.col(b) for b in by],
        *[expr.alias(k) for k, expr in keys],
        *[F.col(c) for c in inputs],
        *preds,
    ).withColumn(HAS_KEY, has_key)
    sets = [by + key_names] + ([by] if total else [])
    grouped = base.groupingSets(sets, *by, *key_names).agg(
        *[m.aggregate(counted) for m in measures if m.kind != "median"],
        (F.grouping(key_names[0]) == 1).alias(IS_TOTAL),
    )
    if medians:
        grouped = _with_medians(grouped, df if values is None else values, by, keys, medians, total)
    # A null-key group is not a stratum; it only fed the total row's means.
    grouped = grouped.where(F.col(IS_TOTAL) | has_key)
    window = Window.partitionBy(*by) if by else Window.partitionBy()
    # Every share's group total in one projection, so Spark plans a single Window.
    shared = sorted({d.of for d in derived if isinstance(d, Share)})
    if shared:
        grouped = grouped.select("*", *[
            F.max(F.when(F.col(IS_TOTAL), F.col(of))).over(window).alias(_total_col(of)) for of in shared])
    for d in derived:
        if isinstance(d, Share):
            grouped = grouped.withColumn(d.name, _share(d))
        elif isinstance(d, Ratio):
            grouped = grouped.withColumn(
                d.name, safe_ratio(d.num, d.den, d.scale, d.on_zero, d.digits)
            )
        else:
            raise TypeError(f"unknown derived column {d!r}")
    labelled = []
    for k in key_names:
        label = total_labels.get(k)
        col = F.when(F.col(IS_TOTAL), F.lit(label)).otherwise(F.col(k))
        labelled.append(col.cast(grouped.schema[k].dataType).alias(k) if label is None else col.alias(k))
    rest = [c for c in grouped.columns
            if c not in key_names and c not in by and not c.startswith("_group_total_")]
    out = grouped.select(*by, *labelled, *rest)
    if columns is not None:
        out = out.select(*columns)
    return out
