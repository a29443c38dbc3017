"""Grouped statistics, with exact medians and modes for groups of any size.

Sums, counts, min/max and deduplication are partially aggregated before the shuffle, so skew does not affect
them. Medians and modes need all of a group's values, so for those, keys are first split by row count:

* Regular keys are shuffled once, by key, and a later join on the key reuses that partitioning. Each key's
  rows, now known to be bounded in number, are collected into one array, and every statistic is computed from
  that array. For groups as small as an applicant's loans, this is much cheaper than an aggregation buffer
  per statistic. Collected rows take many times their shuffle size, so tasks are sized by row count to avoid spills.
* Hot keys stay distributed across the cluster. Their values are counted and ranked in slices, and only one
  summary row per key is unioned with the regular rows before that shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FloatType,
    IntegralType,
)

from creditloom.functions.amounts import nullify_non_finite_amounts
from creditloom.functions.names import quoted, to_sql_literal
from creditloom.operators.dedup import distinct_rows
from creditloom.operators.ordered import compute_exact_quantiles
from creditloom.operators.skew import (
    KeyCensus,
    compute_aggregation_task_count,
    split_hot_keys,
)
from creditloom.sources.scratch import scratch_table
from creditloom.validation import require_columns


@dataclass(frozen=True)
class Formula:
    """A statistic defined by two equivalent SQL templates.

    Attributes:
        gathered: An expression over ``{values}``, the array of a group's non-null values, whose elements
            have the SQL type ``{type}``. The array is sorted if ``combining`` is ``None``.
        combining: An aggregate expression over ``{column}`` with bounded state. Only the median and
            the mode omit it, since they are computed separately for hot keys.
    """

    gathered: str
    combining: str | None = None


Statistic = str | Callable[[Column], Column]
AggregationSpec = Mapping[str, Statistic | Sequence[Statistic]]
TransformFn = Callable[[DataFrame], DataFrame]

# Struct column holding the original input row, used for deduplication.
_ORIGINAL_COL = "_original"

# Struct column holding the precomputed measures in a hot key's summary row.
_SUMMARY_COL = "_summary"

_SUM_SQL = (
    "aggregate({values}, CAST(0 AS {type}), (total, x) -> CAST(total + x AS {type}))"
)
_MEAN_SQL = (
    "try_divide(aggregate({values}, 0D, (total, x) -> total + x), array_size({values}))"
)
_POSITIVE_COUNT_SQL = "array_size(filter({values}, x -> x > 0))"

# In a sorted array, a value equal to the one `run` positions earlier belongs to a new longest run.
_MODE_SQL = """get({values}, aggregate(
    sequence(0, array_size({values}) - 1),
    struct(0 AS run, 0 AS place),
    (best, i) -> IF(get({values}, i - best.run) = get({values}, i), struct(best.run + 1 AS run, i AS place), best)
).place)"""

_STATISTICS = {
    "sum": Formula(_SUM_SQL, "coalesce(sum({column}), 0)"),
    "mean": Formula(_MEAN_SQL, "avg(double({column}))"),
    "median": Formula(
        "get({values}, int((array_size({values}) - 1) div 2)) / 2 + get({values}, int(array_size({values}) div 2)) / 2"
    ),
    "min": Formula("array_min({values})", "min({column})"),
    "max": Formula("array_max({values})", "max({column})"),
    "count": Formula("bigint(array_size({values}))", "count({column})"),
    "mode": Formula(_MODE_SQL),
    "positive_count": Formula(
        f"bigint({_POSITIVE_COUNT_SQL})", "count_if({column} > 0)"
    ),
    "positive_share": Formula(
        f"{_POSITIVE_COUNT_SQL} / _row_count", "count_if({column} > 0) / count(*)"
    ),
}

# Counts all rows in a group, including those where the column is null.
ROW_COUNT = Formula("bigint(_row_count)", "count(*)")


def count_category(category: str) -> Formula:
    """Return a statistic that counts the values equal to ``category``."""
    literal = to_sql_literal(category)
    match_count = f"array_size(filter({{values}}, x -> x = {literal}))"
    return Formula(
        f"IF(array_contains({{values}}, {literal}), {match_count}, 0L)",
        f"count_if({{column}} = {literal})",
    )


@dataclass(frozen=True)
class Measure:
    """An output column ``name``, computed by applying ``statistic`` to the input ``column``."""

    column: str
    statistic: Statistic | Formula
    name: str

    def __post_init__(self) -> None:
        if isinstance(self.statistic, str) and self.statistic not in _STATISTICS:
            raise ValueError(
                f"Unknown statistic {self.statistic!r}; choose from {', '.join(_STATISTICS)}"
            )

    @property
    def formula(self) -> Formula | None:
        """The statistic's SQL definition, or ``None`` if the statistic is a callable."""
        return (
            None
            if callable(self.statistic)
            else _STATISTICS.get(self.statistic, self.statistic)
        )

    @property
    def needs_all_values(self) -> bool:
        """Whether the statistic needs the whole group, so it cannot use partial aggregation."""
        return self.formula is not None and self.formula.combining is None

    def aggregate(self) -> Column:
        """Return the aliased aggregate expression. Only valid when ``needs_all_values`` is false."""
        if self.formula is None:
            return self.statistic(F.col(quoted(self.column))).alias(self.name)
        return F.expr(
            f"{self.formula.combining.format(column=quoted(self.column))} AS {quoted(self.name)}"
        )


def build_measures(
    spec: AggregationSpec, suffixes: Mapping[str, str] | None = None
) -> list[Measure]:
    """Build measures named ``column__statistic``; ``suffixes`` overrides the suffix per statistic."""
    measures = []
    for column, statistics in spec.items():
        for statistic in (
            [statistics]
            if isinstance(statistics, str) or callable(statistics)
            else statistics
        ):
            stat_name = statistic if isinstance(statistic, str) else statistic.__name__
            measures.append(
                Measure(
                    column,
                    statistic,
                    f"{column}__{(suffixes or {}).get(stat_name, stat_name)}",
                )
            )
    return measures


def aggregate_by_spec(
    df: DataFrame, key: str, spec: AggregationSpec, distinct: bool = False
) -> DataFrame:
    """Return one row per non-null ``key``, with a ``column__statistic`` column for each entry of ``spec``.

    ``sum``, ``mean``, ``median``, ``min``, ``max``, ``count`` and ``mode`` ignore nulls. If a group has no values,
    ``sum`` and ``count`` are 0 and the others are null. Ties for the mode resolve to the smallest value.
    ``positive_count`` counts values above 0, and ``positive_share`` divides that by the group's total row
    count. Booleans are treated as 0 and 1. A statistic may also be a named function that maps a column to an
    aggregate expression. With ``distinct``, duplicate rows are counted once.
    """
    return aggregate(df, key, build_measures(spec), distinct=distinct)


def aggregate(
    df: DataFrame,
    key: str,
    measures: Sequence[Measure],
    derive: TransformFn | None = None,
    distinct: bool = False,
    census: KeyCensus | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per non-null ``key``, with one column per measure.

    Args:
        derive: Row-wise transform that adds or replaces non-key columns. It runs after the shuffle,
            so only the input columns are shuffled.
        distinct: Deduplicate the input as ``distinct_rows`` does. With a median or mode, this adds no extra shuffle.
        census: The input's hot key statistics, if the caller has already computed them.
        tasks: The ``compute_aggregation_task_count`` of all inputs whose results will be joined.
            Pass 1 to let Spark choose the partition count.
    """
    require_columns(df, [key])

    def prepare_inputs(rows: DataFrame) -> DataFrame:
        return _select_measure_inputs(derive(rows) if derive else rows, key, measures)

    if not any(measure.needs_all_values for measure in measures):
        rows = df.filter(F.col(key).isNotNull())
        return _aggregate_with_group_by(
            prepare_inputs(distinct_rows(rows) if distinct else rows), key, measures
        )

    rows, hot_rows = split_hot_keys(df, key, census)
    if hot_rows is not None:
        # Union before the shuffle so the result keeps its partitioning. Spark 4.1 does preserve partitioning
        # across a union, but can lose it when it reuses a shuffle, which makes later joins incorrect.
        summaries = _aggregate_hot_keys(
            prepare_inputs(distinct_rows(hot_rows) if distinct else hot_rows),
            key,
            measures,
        )
        summary_rows = summaries.selectExpr(
            quoted(key), f"struct(* EXCEPT ({quoted(key)})) AS {_SUMMARY_COL}"
        )
        rows = rows.unionByName(summary_rows, allowMissingColumns=True)

    tasks = tasks or compute_aggregation_task_count(df)
    rows = rows.repartition(tasks, key) if tasks > 1 else rows.repartition(key)
    if distinct and all(measure.formula for measure in measures):
        rows = nullify_non_finite_amounts(rows).withColumn(
            _ORIGINAL_COL, F.struct(*map(quoted, df.drop(key).columns))
        )
    elif distinct:
        rows = distinct_rows(rows)
    return _aggregate_with_arrays(prepare_inputs(rows), key, measures)


def _get_input_columns(measures: Iterable[Measure]) -> list[str]:
    return list(dict.fromkeys(measure.column for measure in measures))


def _select_measure_inputs(
    rows: DataFrame, key: str, measures: Sequence[Measure]
) -> DataFrame:
    """Drop unused columns and widen the measure input types so that sums do not overflow."""
    columns = [name for name in _get_input_columns(measures) if name != key]
    require_columns(rows, columns)
    passthrough_cols = (
        quoted(name)
        for name in rows.columns
        if name in (key, _ORIGINAL_COL, _SUMMARY_COL)
    )
    widened_cols = (
        f"{_widen_type(quoted(name), rows.schema[name].dataType)} AS {quoted(name)}"
        for name in columns
    )
    return rows.selectExpr(*passthrough_cols, *widened_cols)


def _widen_type(column: str, data_type: DataType) -> str:
    match data_type:
        case BooleanType() | IntegralType():
            return f"bigint({column})"
        case FloatType():
            return f"double({column})"
        case DecimalType():
            return f"CAST({column} AS decimal(38, {data_type.scale}))"
    return column


def _aggregate_with_group_by(
    rows: DataFrame, key: str, measures: Sequence[Measure]
) -> DataFrame:
    if not measures:
        return rows.select(key).distinct()
    return rows.groupBy(key).agg(*(measure.aggregate() for measure in measures))


def _aggregate_with_arrays(
    rows: DataFrame, key: str, measures: Sequence[Measure]
) -> DataFrame:
    """Compute measures from each key's bounded array of rows, or read them from ``_SUMMARY_COL`` for hot keys."""
    array_cols = {
        name: f"_values_{i}"
        for i, name in enumerate(_get_input_columns(m for m in measures if m.formula))
    }
    cols_to_sort = _get_input_columns(m for m in measures if m.needs_all_values)
    dtypes = dict(rows.dtypes)

    def values_sql(column: str) -> str:
        non_null_values = f"array_compact(_rows.{quoted(column)})"
        return (
            f"sort_array({non_null_values})"
            if column in cols_to_sort
            else non_null_values
        )

    def measure_sql(measure: Measure) -> str:
        name = expr = quoted(measure.name)
        if measure.formula:
            expr = measure.formula.gathered.format(
                values=array_cols[measure.column], type=dtypes[measure.column]
            )
        if _SUMMARY_COL in dtypes:
            expr = f"IF({_SUMMARY_COL} IS NULL, {expr}, {_SUMMARY_COL}.{name})"
        return f"{expr} AS {name}"

    agg_exprs = [
        F.expr(
            f"{'collect_set' if _ORIGINAL_COL in dtypes else 'collect_list'}(_row) AS _rows"
        )
    ]
    agg_exprs += [
        measure.aggregate() for measure in measures if measure.formula is None
    ]
    if _SUMMARY_COL in dtypes:
        agg_exprs.append(F.first(_SUMMARY_COL).alias(_SUMMARY_COL))
    fields = (
        quoted(name) for name in dtypes if name in array_cols or name == _ORIGINAL_COL
    )
    return (
        rows.selectExpr("*", f"struct({', '.join(fields)}) AS _row")
        .groupBy(key)
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "array_size(_rows) AS _row_count",
            *(f"{values_sql(c)} AS {array_cols[c]}" for c in array_cols),
        )
        .selectExpr(quoted(key), *map(measure_sql, measures))
    )


def _aggregate_hot_keys(
    rows: DataFrame, key: str, measures: Sequence[Measure]
) -> DataFrame:
    rows = scratch_table(rows, "hot-rows")
    result = _aggregate_with_group_by(
        rows, key, [measure for measure in measures if not measure.needs_all_values]
    )
    for statistic, compute_fn in {
        "median": _sliced_medians,
        "mode": _counted_modes,
    }.items():
        if matching_measures := [
            measure for measure in measures if measure.statistic == statistic
        ]:
            result = result.join(compute_fn(rows, key, matching_measures), key, "left")
    return result


def _sliced_medians(rows: DataFrame, key: str, medians: Sequence[Measure]) -> DataFrame:
    columns = _get_input_columns(medians)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    exploded_df = rows.selectExpr(
        f"{quoted(key)} AS key", f"posexplode(array({values_sql})) AS (position, cell)"
    )
    medians_df = compute_exact_quantiles(
        exploded_df, F.col("cell"), {"median": 0.5}, by=["key", "position"]
    )
    pivot_exprs = (
        F.expr(f"max(IF(position = {columns.index(measure.column)}, median, NULL))")
        for measure in medians
    )
    return (
        medians_df.groupBy("key")
        .agg(*pivot_exprs)
        .toDF(key, *(measure.name for measure in medians))
    )


def _counted_modes(rows: DataFrame, key: str, modes: Sequence[Measure]) -> DataFrame:
    """Compute modes from a single grouping-sets count. Each count row covers one column; the others are null."""
    aliases = {name: f"value_{i}" for i, name in enumerate(_get_input_columns(modes))}
    renamed_df = rows.select(*map(quoted, (key, *aliases))).toDF(
        "key", *aliases.values()
    )
    counts_df = renamed_df.groupingSets(
        [["key", alias] for alias in aliases.values()], *renamed_df.columns
    ).count()
    mode_template = "min_by({0}, struct(-count, {0})) FILTER (WHERE {0} IS NOT NULL)"
    mode_exprs = (
        F.expr(mode_template.format(aliases[measure.column])) for measure in modes
    )
    return (
        counts_df.groupBy("key")
        .agg(*mode_exprs)
        .toDF(key, *(measure.name for measure in modes))
    )
