"""Data profiling: table shape, missing values, frequent values and numeric distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.operators.rows import require_fields
from forecourt.sources.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# 2**14 registers give a distinct count with a standard error below one percent.
_SKETCH_BITS = 14


def build_summary_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Aggregate the whole table once into several rows of named aggregates and constants."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, its null or NaN count, and the table's shape."""

    def is_missing(name: str, data_type: str) -> Column:
        is_float = data_type in ("float", "double")
        return isnull(name) | isnan(name) if is_float else isnull(name)

    return build_summary_rows(
        df,
        [
            {
                "column_name": name,
                "column_no": position,
                "data_type": data_type,
                "row_count": F.count("*"),
                "column_count": len(df.columns),
                "null_count": count_if(is_missing(name, data_type)),
            }
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ],
    )


def profile_column_quality(
    df: DataFrame, column: str, sentinels: Sequence[str]
) -> DataFrame:
    """Count a string column's null, empty and sentinel values. Sentinel matching ignores case."""
    text = col(column)
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        count_if(text.isNull()).alias("null_count"),
        count_if(text == "").alias("blank_count"),
        count_if(lower(text).isin(*sentinels)).alias("sentinel_count"),
    )
    return counts_df.withColumn(
        "total_bad", expr("null_count + blank_count + sentinel_count")
    )


def find_missing_value_rows(
    df: DataFrame, column: str, sentinels: Sequence[str]
) -> DataFrame:
    """Return rows where ``column`` is null, empty or an exact match for a sentinel value."""
    return df.filter(isnull(column) | col(column).isin("", *sentinels))


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the ``count`` of each non-null value, optionally weighted by column ``weight``."""
    return require_fields(df, [column]).groupBy(column).agg(_weighted_count(weight))


def mode_per_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return each column's most frequent non-null value per group. Ties go to the smallest.

    Spark's built-in ``mode`` collects a group's distinct values in one task. This only compares
    counts.
    """
    grouping_sets = [[*keys, name] for name in columns]
    counts_df = df.groupingSets(grouping_sets, *keys, *columns).agg(
        _weighted_count(weight)
    )

    def build_mode_expr(name: str) -> Column:
        return F.min(when(isnotnull(name), struct(-col("count"), name)))[name].alias(
            name
        )

    return counts_df.groupBy(*keys).agg(*map(build_mode_expr, columns))


def _weighted_count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else F.count("*")).alias("count")


def describe_numeric(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
    band_width: float = 0.125,
) -> DataFrame:
    """Compute count, mean, sample std, min, exact interpolated quartiles and max per group.

    Spark's built-in exact percentile collects a group's values in one task. This counts rows per
    distinct value, then bins those counts into bands. A task processes either a group's band
    totals or the values of one band, so ``band_width`` should split the value range into a few
    thousand bands. Null and NaN are ignored, and groups with no values are omitted.
    """
    value = col(column).cast("double")
    group_key = struct(lit(True).alias("_all"), *keys)
    histogram_df = materialize(
        df.filter(value.isNotNull() & ~isnan(value))
        .groupBy(group_key.alias("group"), value.alias("value"))
        .agg(_weighted_count(weight))
        .withColumn("band", floor(col("value") / band_width) * band_width)
    )
    return _compute_quartiles(histogram_df, _aggregate_bands(histogram_df)).select(
        *[f"group.{key}" for key in keys],
        *[f"whole.{name}" for name in ("count", "mean", "std", "min")],
        *QUARTILES,
        "whole.max",
    )


def _aggregate_bands(histogram_df: DataFrame) -> DataFrame:
    """Compute each band's ``count``, the row count ``below`` it and group statistics (``whole``).

    Values are summed as offsets from their band's lower bound, which avoids precision loss in the
    variance when values are large and close together.
    """
    count = col("count")
    band = col("band")
    offset_sum = col("distances")
    offset = col("value") - band
    bands_df = histogram_df.groupBy("group", "band").agg(
        F.sum(count).alias("count"),
        F.sum(count * offset).alias("distances"),
        F.sum(count * offset * offset).alias("squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    window = Window.partitionBy("group")
    bands_df = bands_df.withColumns(
        {
            "below": F.sum(count).over(window.orderBy(band)) - count,
            "total": F.sum(count).over(window),
            "mean": F.sum(count * band + offset_sum).over(window)
            / F.sum(count).over(window),
            "min": F.min("min").over(window),
            "max": F.max("max").over(window),
        }
    )
    shift = band - col("mean")
    sum_squares = F.sum(col("squares") + shift * (2 * offset_sum + count * shift)).over(
        window
    )
    sum_squares = when(col("min") == col("max"), 0.0).otherwise(F.abs(sum_squares))
    std = sqrt(try_divide(sum_squares, col("total") - 1))
    group_stats = struct(
        col("total").alias("count"), "mean", std.alias("std"), "min", "max"
    )
    return bands_df.select("group", band, count, "below", group_stats.alias("whole"))


def _compute_quartiles(histogram_df: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Compute quartiles, using band totals to sort only the bands that contain one."""
    count, below = col("count"), col("below")
    ranks = {
        name: quantile * (col("whole.count") - 1)
        for name, quantile in QUARTILES.items()
    }
    # Each quartile's interpolation weight for the rows ranked ``below`` to ``below + count - 1``.
    weights = {
        name: greatest(least(below + count, rank + 1) - greatest(below, rank), lit(0.0))
        for name, rank in ranks.items()
    }
    quartile_bands_df = bands_df.filter(greatest(*weights.values()) > 0).drop("count")
    band_window = Window.partitionBy("group", "band").orderBy("value")
    return (
        histogram_df.join(quartile_bands_df, ["group", "band"])
        .withColumn("below", below + F.sum(count).over(band_window) - count)
        .groupBy("group", "whole")
        .agg(
            *[
                F.sum(col("value") * weight).alias(name)
                for name, weight in weights.items()
            ]
        )
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a mergeable, fixed-size HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def approx_cardinalities(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""
    return build_summary_rows(
        df,
        [
            {
                "column_name": name,
                "value_count": F.count(name),
                "approx_distinct": hll_sketch_estimate(distinct_sketch(name)),
            }
            for name in df.columns
        ],
    )


def approx_frequent_items(df: DataFrame, min_support: float) -> DataFrame:
    """Find each column's non-null values that occur in at least a ``min_support`` fraction of rows.

    A single scan returns every such value and none below half that threshold. The frequent-items
    sketch tracks enough values to bound each count's error by ``min_support / 5`` of the row count.
    """
    max_items = int(2 / min_support) + 1
    max_tracked = int(20 / min_support)
    top_items_df = build_summary_rows(
        df,
        [
            {
                "column_name": name,
                "row_count": F.count("*"),
                "top": expr(
                    f"approx_top_k(CAST(`{name}` AS string), {max_items}, {max_tracked})"
                ),
            }
            for name in df.columns
        ],
    )
    return (
        top_items_df.select("column_name", "row_count", inline("top"))
        .filter(
            isnotnull("item") & (col("count") >= 0.75 * min_support * col("row_count"))
        )
        .selectExpr("column_name", "item AS column_value", "count AS approx_count")
    )
