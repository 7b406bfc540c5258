"""Prefix sums, row numbers and top-k rankings that avoid shuffling a whole group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_LEVEL_BITS = 10
_RANGE_BITS = 16


def id_ranges(df: DataFrame, id_col: str) -> list[Column]:
    """Bucket an id column into nested ranges, each with at most 2**16 direct children regardless of skew."""
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    max_shift = (
        0
        if min_id is None
        else max((max_id - min_id).bit_length() - _TOP_LEVEL_BITS, 0)
    )
    shifts = [*range(max_shift, _RANGE_BITS, -_RANGE_BITS), min(max_shift, _RANGE_BITS)]
    return _select_range_levels(
        df, [F.expr(f"shiftright(bigint({id_col}), {shift})") for shift in shifts]
    )


def magnitude_ranges(df: DataFrame, value_expr: str) -> list[Column]:
    """Bucket a floating-point expression into nested ranges, using a log scale to handle any magnitude."""
    signed_log = f"if({value_expr} = 0, 0D, signum({value_expr}) * (least(log2(abs({value_expr})), 1024) + 1075))"
    return _select_range_levels(
        df, [F.expr(f"floor({signed_log} * {1 << bits})") for bits in (8, 24, 40)]
    )


def _select_range_levels(df: DataFrame, levels: list[Column]) -> list[Column]:
    """Keep finer levels only while some range exceeds the row limit, since each level costs two shuffles."""
    for depth, level in enumerate(levels[:-1], start=1):
        if df.groupBy(level).count().where(f"count > {1 << _RANGE_BITS}").isEmpty():
            return levels[:depth]
    return levels


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    ranges: Sequence[Column],
    sum_exprs: Mapping[str, Column],
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each entry of ``sum_exprs`` with its sum over the preceding rows of the same group.

    ``order`` must be non-null and unique within a group. ``ranges`` bucket it into nested ranges, coarsest
    first, and must be non-decreasing in ``order``. Each finest range is summed in its own window partition, offset
    by the total of the preceding ranges, which is computed recursively one level up. Pass ``same_keys`` to
    compute those offsets from an equivalent DataFrame that is cheaper to read than ``df``.
    """
    levels = {f"_range_{depth}": column for depth, column in enumerate(ranges)}
    new_cols = {**levels, "_order": order, **sum_exprs}
    prepared_df = df.withColumns(new_cols)
    offset_source_df = (df if same_keys is None else same_keys).withColumns(new_cols)
    return _compute_prefix_sums(
        prepared_df, offset_source_df, list(keys), [*levels, "_order"], list(sum_exprs)
    ).drop(*levels, "_order")


def _compute_prefix_sums(
    df: DataFrame,
    offset_source_df: DataFrame,
    keys: list[str],
    levels: list[str],
    sum_cols: list[str],
) -> DataFrame:
    *range_cols, order = levels
    if range_cols:
        range_sums = offset_source_df.groupBy(*keys, *range_cols).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        # An offset row has a null order value, so it sorts first within its range.
        df = df.unionByName(
            _compute_prefix_sums(range_sums, range_sums, keys, range_cols, sum_cols),
            allowMissingColumns=True,
        )
    window = (
        Window.partitionBy(*keys, *range_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed_df = df.withColumns(
        {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sum_cols}
    )
    return summed_df.where(F.isnotnull(order))


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str] = (),
    order: str = "row_id",
    output_col: str = "ordinal",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 0 by a unique integer column. With ``same_keys``, ``df`` is scanned only once."""
    ranges = id_ranges(df if same_keys is None else same_keys, order)
    return with_exclusive_prefix_sums(
        df, keys, F.col(order), ranges, {output_col: F.lit(1)}, same_keys
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    For a small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before the
    shuffle. For a larger ``k``, groups are salted and each salt bucket is reduced to its top ``k`` first.
    """
    conf = df.sparkSession.conf
    if not keys:
        df = df.orderBy(*order).limit(k)
    elif k > int(conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(
            F.hash(*df.columns), F.lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = _rank_and_limit(
            df.withColumn("_salt", salt), [*keys, "_salt"], order, k
        ).drop("_salt")
    return _rank_and_limit(df, keys, order, k)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(f"rank <= {k}")
