"""Aggregate data into small chart-ready tables. Rendering is left to downstream plotting tools."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    all_not_null,
    col,
    cols,
    explode_variants,
    alias_columns,
    quoted,
    stack_columns,
)
from tablewright.functions.distributions import normal_pdf
from tablewright.functions.numbers import is_finite, positive_or_null, ratio
from tablewright.operators import quantiles
from tablewright.operators.joins import (
    join_groups,
    null_safe_join,
    with_group_aggregates,
)
from tablewright.operators.ordering import explode_range
from tablewright.operators.quantiles import Distribution
from tablewright.runtime import materialize, materialize_with_size
from tablewright.sources.tables import literal_table

# Beyond this many bandwidths a Gaussian kernel is below 1e-15 of its peak.
KERNEL_CUTOFF = 8.5
# Values are pre-aggregated into this many cells per bandwidth, which changes the density by less than 0.1%.
CELLS_PER_BANDWIDTH = 32


def equal_width_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the value's index among ``bins`` equal-width bins from ``low`` to ``high``, inclusive."""
    index = F.coalesce(F.floor(ratio((value - low) * bins, high - low)), F.lit(0))
    return F.when(is_finite(value), F.least(index, F.lit(bins) - 1))


def grid_point(index: Column, num_points: int, low: Column, high: Column) -> Column:
    """Return the coordinate at ``index`` among ``num_points`` evenly spaced points from ``low`` to ``high``."""
    return low + index * (high - low) / (num_points - 1)


def _finite_min_max(value: Column) -> tuple[Column, Column]:
    finite_value = F.when(is_finite(value), value)
    return F.min(finite_value), F.max(finite_value)


def _histogram_axis(low: Column, high: Column, bins: Column) -> dict[str, Column]:
    """Return the histogram bounds and bin count. A constant column gets a unit-width range around its value."""
    padding = F.when(low == high, 0.5).otherwise(0.0)
    return {"low": low - padding, "high": high + padding, "bins": bins.cast("long")}


def _fill_bins(
    frequencies_df: DataFrame, axes: DataFrame, by: Sequence[str]
) -> DataFrame:
    axes = materialize_with_size(axes.where(F.col("low").isNotNull()))
    low = F.col("low")
    high = F.col("high")
    bins = F.col("bins")
    binned_df = join_groups(frequencies_df, axes, by).withColumn(
        "bin", equal_width_bin(F.col("value"), low, high, bins)
    )
    counts_df = binned_df.groupBy(*cols(by), "bin").agg(F.sum("rows").alias("n"))
    return null_safe_join(
        explode_range(axes.rows, F.lit(0), bins - 1, "bin"),
        counts_df,
        [*by, "bin"],
        "left",
    ).select(
        *cols(by),
        "bin",
        (low + F.col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def histogram(
    df: DataFrame,
    value: ColumnOrName,
    bins: int,
    by: Sequence[str] = (),
    shared_range: bool = False,
) -> DataFrame:
    """Count values in ``bins`` equal-width bins, including empty ones, over a per-group or shared range."""
    values_df = df.select(
        *cols(by), col(value).cast("double").alias("value"), F.lit(1).alias("rows")
    )
    low, high = _finite_min_max(F.col("value"))
    ranges_df = (
        values_df.groupBy(cols(by))
        .agg(low.alias("low"), high.alias("high"))
        .where("low is not null")
    )
    if shared_range:
        global_range_df = with_group_aggregates(
            materialize_with_size(ranges_df),
            [],
            {"_low": F.min("low"), "_high": F.max("high")},
        )
        ranges_df = global_range_df.withColumns(
            {"low": F.col("_low"), "high": F.col("_high")}
        )
    axes_df = ranges_df.select(
        *cols(by),
        *alias_columns(_histogram_axis(F.col("low"), F.col("high"), F.lit(bins))),
    )
    return _fill_bins(values_df, axes_df, by)


def auto_histogram(distribution: Distribution) -> DataFrame:
    """Build a :func:`histogram` using the larger of the Sturges and Freedman-Diaconis bin counts."""
    n = quantiles.count()
    low, high = _finite_min_max(F.col("value"))
    # Compute ceil(log2(n)) as the bit length of n - 1, since the logarithm of a power of two can round up.
    sturges_bins = F.length(F.bin(n - 1)) + 1
    width = 2 * (quantiles.quantile(0.75) - quantiles.quantile(0.25)) * F.pow(n, -1 / 3)
    bins = F.when(
        high > low,
        F.greatest(sturges_bins, F.ceil(ratio(high - low, positive_or_null(width)))),
    ).otherwise(1)
    return _fill_bins(
        distribution.table,
        distribution.summarise(**_histogram_axis(low, high, bins)),
        distribution.by,
    )


def binned_means(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Average both columns in equal-width bins of ``x`` to show the trend of a scatter plot of any size."""
    low, high = map(F.lit, df.agg(*_finite_min_max(col(x))).first())
    grouped = df.where(all_not_null([x, y])).groupBy(
        equal_width_bin(col(x), low, high, bins).alias("bin")
    )
    return grouped.agg(
        F.count("*").alias("n"),
        *[F.avg(col(name)).alias(f"mean_{name}") for name in (x, y)],
    )


def densities_by_hue(
    df: DataFrame, columns: Sequence[str], hue: str, width: float
) -> DataFrame:
    """Compute a unit-area histogram per ``hue`` level, using aligned fixed-width bins and omitting empty ones."""
    values_df = stack_columns(df, columns, keep=[hue]).where(
        all_not_null([hue, "value"])
    )
    by = ["column_name", hue]
    level_stats = materialize_with_size(
        values_df.groupBy(cols(by)).agg(
            F.min("value").alias("_least"), F.count("*").alias("size")
        )
    )
    level_stats = level_stats.standing_for(
        with_group_aggregates(
            level_stats, ["column_name"], {"low": F.min("_least")}
        ).drop("_least")
    )
    bin_index = F.floor((F.col("value") - F.col("low")) / width).alias("bin")
    counts_df = (
        join_groups(values_df, level_stats, by, size="size")
        .groupBy(*cols(by), "low", "size", bin_index)
        .count()
    )
    return counts_df.select(
        *cols(by),
        "bin",
        (F.col("low") + F.col("bin") * width).alias("bin_low"),
        F.col("count").alias("n"),
        ratio("count", width * F.col("size")).alias("density"),
    )


def kernel_densities(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    num_points: int = 200,
    margin: float = 0.0,
) -> DataFrame:
    """Return each group's ``size`` and Gaussian kernel density estimate, using Scott's bandwidth.

    The evaluation grid is evenly spaced and extends ``margin`` bandwidths beyond the group's range.

    Rows are pre-aggregated into narrow cells, and each cell contributes only to grid points within the kernel
    cutoff, which bounds the number of kernel evaluations. Groups with fewer than two distinct values are skipped.
    """
    x = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    values_df = df.select(
        *cols(by), col(value_col).cast("double").alias("value")
    ).where(is_finite(x))
    scott_bandwidth = F.stddev(x) * F.pow(F.count(x), -0.2)
    agg_exprs = {
        "size": F.count(x),
        "low": F.min(x),
        "high": F.max(x),
        "bandwidth": scott_bandwidth,
    }
    grid_bounds = {"low": low - margin * bandwidth, "high": high + margin * bandwidth}
    group_stats = materialize_with_size(
        values_df.groupBy(cols(by))
        .agg(*alias_columns(agg_exprs))
        .where(high > low)
        .withColumns(grid_bounds)
    )

    group_keys = cols(group_stats.rows.columns)
    cell_index = F.floor((x - low) / bandwidth * CELLS_PER_BANDWIDTH)
    joined_df = join_groups(values_df, group_stats, by, "inner", size="size")
    cells_df = joined_df.groupBy(*group_keys, cell_index).agg(
        F.avg(x).alias("value"), F.count("*").alias("weight")
    )
    step = (high - low) / (num_points - 1)
    first_point = F.greatest(
        F.ceil((x - KERNEL_CUTOFF * bandwidth - low) / step), F.lit(0)
    ).cast("int")
    last_point = F.least(
        F.floor((x + KERNEL_CUTOFF * bandwidth - low) / step), F.lit(num_points - 1)
    ).cast("int")
    cell_points_df = cells_df.select(
        *group_keys,
        x,
        "weight",
        F.explode(
            F.when(first_point <= last_point, F.sequence(first_point, last_point))
        ),
    )
    full_grid_df = group_stats.rows.select(
        *group_keys,
        low,
        F.lit(0),
        F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))),
    )
    terms_df = cell_points_df.union(full_grid_df).toDF(
        *group_stats.rows.columns, "value", "weight", "point"
    )

    grid_x = grid_point(F.col("point"), num_points, low, high)
    kernel = (
        F.col("weight")
        * normal_pdf((grid_x - x) / bandwidth)
        / (F.col("size") * bandwidth)
    )
    return terms_df.groupBy(
        *cols(by), "point", grid_x.alias("x"), bandwidth, "size"
    ).agg(F.sum(kernel).alias("density"))


def top_levels_by_hue(df: DataFrame, column: str, hue: str, count: int) -> DataFrame:
    """Return count plot data: the ``count`` most frequent levels split by ``hue``, as a percentage of all rows."""
    counts_df = materialize(
        df.groupBy(col(column), col(hue)).agg(F.count("*").alias("n"))
    )
    totals_df = (
        counts_df.where(col(column).isNotNull())
        .groupBy(col(column))
        .agg(F.sum("n").alias("level_total"))
    )
    top_levels = totals_df.orderBy(F.desc("level_total"), col(column)).take(count)
    schema = (
        f"{quoted(column)} {dict(df.dtypes)[column]}, level_total bigint, place int"
    )
    top_levels_df = literal_table(
        df.sparkSession,
        [(*row, rank) for rank, row in enumerate(top_levels, 1)],
        schema,
    )
    percent = ratio(100 * F.col("n"), counts_df.agg(F.sum("n")).scalar())
    bars_df = null_safe_join(
        counts_df.where(col(hue).isNotNull()),
        F.broadcast(top_levels_df),
        [column],
        "inner",
    )
    return bars_df.select(
        col(column), col(hue), "place", "level_total", "n", percent.alias("percent")
    )


def pair_grid(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram for every pair of ``columns``, omitting empty cells."""
    value_exprs = {name: col(name).cast("double") for name in columns}
    bounds = df.agg(
        *[F.array(*_finite_min_max(value)) for value in value_exprs.values()]
    ).first()
    bin_exprs = {
        name: equal_width_bin(value, F.lit(low), F.lit(high), bins).cast("int")
        for (name, value), (low, high) in zip(value_exprs.items(), bounds)
    }
    pairs = explode_variants(
        {"column_x": F.lit(x), "column_y": F.lit(y), "bin_x": col(x), "bin_y": col(y)}
        for x, y in combinations(columns, 2)
    )
    binned_df = (
        df.withColumns(bin_exprs)
        .select(*cols(by), pairs)
        .where(all_not_null(["bin_x", "bin_y"]))
    )
    return binned_df.groupBy(cols(binned_df.columns)).agg(F.count("*").alias("n"))


def pair_plot(
    df: DataFrame,
    columns: Sequence[str],
    hue: str,
    bins: int = 20,
    num_points: int = 200,
) -> DataFrame:
    """Return pair plot data by ``hue``: kernel densities on the diagonal and :func:`pair_grid` counts elsewhere.

    Each density is scaled by its level's share of the column's values, so the areas in a panel sum to one.
    On the diagonal, ``n`` is the level count. Elsewhere it is the cell count, and ``x`` and ``density`` are null.
    """
    values_df = stack_columns(df, columns, [hue]).where(is_finite("value"))
    totals_df = values_df.groupBy("column_name").agg(F.count("*").alias("total"))
    densities_df = kernel_densities(
        values_df, "value", ["column_name", hue], num_points, margin=3.0
    )
    diagonal_df = join_groups(densities_df, totals_df, ["column_name"]).selectExpr(
        *(
            "column_name as column_x",
            "column_name as column_y",
            quoted(hue),
            "point as index_x",
            "point as index_y",
        ),
        *("size as n", "x", "density * size / total as density"),
    )
    off_diagonal_df = pair_grid(df, columns, bins, [hue]).withColumnsRenamed(
        {"bin_x": "index_x", "bin_y": "index_y"}
    )
    return diagonal_df.unionByName(off_diagonal_df, allowMissingColumns=True)
