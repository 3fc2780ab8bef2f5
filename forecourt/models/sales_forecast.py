"""Forecast a year of sales for each area from trend and seasonality.

For each series, log sales are modelled as a level per month of the year plus a shared slope. The
slope comes from the median year-over-year change and each level is the median of that month's
detrended values, so both are robust to outliers. Zero and negative figures are corrections rather
than sales and are excluded from the fit. To avoid extrapolating noise, the slope is zero unless a
sign test on the year-over-year changes is significant.

Each series has one row per calendar month, and all series are fitted together after one shuffle.
"""

from datetime import date
from sys import float_info

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    least,
    lit,
    log,
    map_from_entries,
    median,
    months_between,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from forecourt.models.scores import mean_absolute_error, report_scores
from forecourt.operators.rows import require_fields
from forecourt.plans.area_sales import get_latest_figures
from forecourt.schemas import PRODUCT_CODES
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store

FIRST_FORECAST_MONTH = date(2024, 3, 1)
MIN_TRAINING_MONTHS = 24

_SERIES_KEYS = ("area_id", "product")

# Sign test threshold in standard deviations, roughly the 5% significance level.
_TREND_DEVIATIONS = 2


def forecast_year(
    sales: DataFrame, start_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast twelve months for each series from ``get_latest_figures`` with enough history.

    Each row also includes the month's actual value, if available, and a baseline: the mean of the
    twelve most recent training values.
    """
    step = col("step")
    observations = (
        require_fields(sales, ["sales_value"])
        .withColumn("step", months_between("sales_month", lit(start_month)).cast("int"))
        .filter(step < 12)
    )
    # Fall back to the series' mean level for a month of the year with no data.
    level = coalesce("season.level", "mean_level")
    forecast = zeroifnull(exp(level + col("slope") * step))
    return (
        _fit_series(observations)
        .filter(col("months") >= MIN_TRAINING_MONTHS)
        .withColumn("step", explode(sequence(lit(0), lit(11))))
        .withColumn("season", try_element_at("seasons", step))
        .select(
            *_SERIES_KEYS,
            add_months(lit(start_month), step).alias("sales_month"),
            least(forecast, lit(float_info.max)).alias("forecast_value"),
            col("season.actual").alias("actual_value"),
            "baseline_value",
        )
    )


def _fit_series(observations: DataFrame) -> DataFrame:
    """Fit the slope and seasonal levels, returning one row per series.

    ``step`` is the offset in months from the first forecast month; negative steps are training data.
    """
    step = col("step")
    value = col("sales_value")
    is_train = col("step") < 0
    log_value = when(is_train & (value > 0), log(value))
    window = Window.partitionBy(*_SERIES_KEYS)
    desc_window = window.orderBy(step.desc())
    prior_year_log_value = F.max(log_value).over(desc_window.rangeBetween(12, 12))
    sign_sum = F.sum(signum("growth")).over(window)
    n_changes = count("growth").over(window)
    has_trend = F.abs(sign_sum) >= _TREND_DEVIATIONS * sqrt(n_changes)
    seasonal_stats = (
        observations.withColumns(
            {
                "is_recent": is_train & (count_if(is_train).over(desc_window) <= 12),
                "growth": (log_value - prior_year_log_value) / 12,
            }
        )
        .withColumn(
            "slope", when(has_trend, median("growth").over(window)).otherwise(0.0)
        )
        .groupBy(*_SERIES_KEYS, "slope", pmod(step, 12).alias("season"))
        .agg(
            count_if(is_train).alias("months"),
            F.sum(when(col("is_recent"), value / 12)).alias("recent_share"),
            F.max(when(~is_train, value)).alias("actual"),
            median(log_value - col("slope") * step).alias("level"),
        )
    )
    season_entry = struct("season", struct("level", "actual"))
    return seasonal_stats.groupBy(*_SERIES_KEYS, "slope").agg(
        F.sum("months").alias("months"),
        F.sum("recent_share").alias("baseline_value"),
        avg("level").alias("mean_level"),
        map_from_entries(collect_list(season_entry)).alias("seasons"),
    )


def forecast_area_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast a year of sales per area for supply planning.

    Returns one row per area, pump fuel and month from March 2024, forecast from earlier months. The
    errors of the forecast and of a flat baseline are written to ``model_scores``.
    """
    sales = get_latest_figures(read_input(spark, data_dir, "area_sales"), PRODUCT_CODES)
    forecasts = materialize(forecast_year(sales))
    report_scores(
        Store(spark, output_dir),
        "sales forecast",
        "mean absolute error",
        require_fields(forecasts, ["actual_value"]),
        mean_absolute_error("forecast_value", "actual_value"),
        mean_absolute_error("baseline_value", "actual_value"),
    )
    return forecasts
