"""Histograms and density curves for integer values.

Both are computed from a frequency table ``(value, n)``. That table stays small: texts totalling T characters have
fewer than ``sqrt(2 * T) + 1`` distinct lengths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslab.settings import DENSITY_POINTS, TEXT_LENGTH_BINS

# Densities below this are reported as 0.
NEGLIGIBLE_DENSITY = 1e-12


def frequencies(
    df: DataFrame, value_col: Column, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Build a frequency table of the non-null values, weighting each row by the SQL expression ``weight``."""
    values = df.select(*keys, value_col.alias("value"), F.expr(f"{weight} AS n")).where(
        "value IS NOT NULL"
    )
    return values.groupBy(*keys, F.expr("bigint(value) AS value")).agg(
        F.sum("n").alias("n")
    )


def histogram(counts: DataFrame, n_bins: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(bin, bin_start, bin_end, n)`` rows for equal-width bins between each key's minimum and maximum.

    Empty bins are included, and only the last bin includes its upper edge. A single distinct value gets a range of
    +/- 0.5. Bins are assigned with integer arithmetic to avoid rounding errors at bin edges.
    """
    bounds_df = counts.withColumn("bounds", _bounds(counts, keys)).select(
        *counts.columns, "bounds.*"
    )
    bin_expr = f"int(if(lo = hi, {n_bins // 2}, least((value - lo) * {n_bins} div (hi - lo), {n_bins - 1}))) AS bin"
    binned = bounds_df.groupBy(*keys, "lo", "hi", F.expr(bin_expr)).agg(
        F.sum("n").alias("n")
    )
    bin_maps = binned.groupBy(*keys, "lo", "hi").agg(
        F.expr("map_from_entries(collect_list(struct(bin, n))) AS bars")
    )
    all_bins = bin_maps.selectExpr(
        *keys,
        "bars",
        "if(lo = hi, lo - 0.5D, lo) AS start",
        "if(lo = hi, 1D, hi - lo) AS width",
        f"explode(sequence(0, {n_bins - 1})) AS bin",
    )
    return all_bins.selectExpr(
        *keys,
        "bin",
        f"start + bin * width / {n_bins} AS bin_start",
        f"start + (bin + 1) * width / {n_bins} AS bin_end",
        "coalesce(bars[bin], 0) AS n",
    )


def _bounds(counts: DataFrame, keys: Sequence[str]) -> Column:
    if keys:
        key_window = Window.partitionBy(*keys)
        return F.struct(
            F.min("value").over(key_window).alias("lo"),
            F.max("value").over(key_window).alias("hi"),
        )
    # Referencing both columns lets Spark reuse the frequency table's shuffle in the subquery.
    return (
        counts.where("n > 0")
        .selectExpr("struct(min(value) AS lo, max(value) AS hi)")
        .scalar()
    )


def density_curve(
    counts: DataFrame, n_points: int = DENSITY_POINTS, n_bins: int = TEXT_LENGTH_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid from minimum to maximum.

    ``scaled_count`` is the density scaled to match a histogram with ``n_bins`` bins. The result is empty if there
    are fewer than two distinct values.
    """
    # Decimal sums keep the variance exact when the values are large and close together.
    sums = counts.selectExpr("*", "CAST(value AS DECIMAL(19, 0)) AS exact").selectExpr(
        "sum(n) AS total",
        "min(value) AS lo",
        "max(value) AS hi",
        "sum(exact * n) AS linear",
        "sum(exact * exact * n) AS square",
    )
    variance = (
        "try_divide(double(total * square - linear * linear), total * (total - 1D))"
    )
    kde_params = sums.selectExpr(
        f"struct(total, lo, hi, sqrt({variance}) * pow(total, -0.2D) AS bandwidth)"
    )
    kde_input = (
        counts.withColumn("shape", kde_params.scalar())
        .select("value", "n", "shape.*")
        .where("lo < hi")
    )
    grid = kde_input.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point")
    grid = grid.withColumn("x", F.expr(f"lo + point * (hi - lo) / {n_points - 1}"))
    kernel = "n * exp(-pow((x - value) / bandwidth, 2) / 2) / (total * bandwidth * sqrt(2 * pi()))"
    curve = grid.groupBy(
        "point", "x", F.expr(f"double(total) * (hi - lo) / {n_bins} AS scale")
    )
    curve = curve.agg(
        F.expr(
            f"if(sum({kernel}) < {NEGLIGIBLE_DENSITY}, 0D, sum({kernel})) AS density"
        )
    )
    return curve.selectExpr("point", "x", "density", "density * scale AS scaled_count")
