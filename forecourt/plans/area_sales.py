"""Process area sales sheets, whose figures are revised across published editions.

Sheets stay in wide format for as long as possible, so shuffles and windows process one row per
month instead of one per cell. By then, an area has at most one row per month and publication date.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    month,
    struct,
    try_divide,
    when,
    year,
)

from forecourt.functions.text import map_values, parse_number
from forecourt.operators.lookup import impute_group_mean
from forecourt.operators.rows import drop_duplicate_rows, filter_years, require_fields
from forecourt.plans.sales import SALES_YEARS, unpivot_sheet, parse_monthly_rows
from forecourt.schemas import PRODUCT_CODES, SALES_MEASURES
from forecourt.sources.inputs import read_input
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store, Table

# Maps each published total to its component measures.
TOTALS = {
    "gasoline_total": ("regular", "premium_95", "premium_98", "ethanol_blend"),
    "jet_total": ("jet_domestic", "jet_international"),
    "lpg_total": ("lpg_auto", "lpg_other"),
}

# Figures have one decimal place, so rounding alone can put a total this far from its component sum.
TOTAL_TOLERANCE = 0.25

# Editions published before this date form the initial load of the figures table.
FIRST_UPSERT_DAY = date(2024, 1, 1)

_AREA_MONTH_SCHEMA = {"area_id": "bigint", "sales_month": "date"}
_FIGURE_SCHEMA = {
    "sales_value": "double",
    "published_on": "date",
    "original_value": "double",
    "editions": "int",
}


def _deduplicate_editions(editions: DataFrame) -> DataFrame:
    max_exprs = [expr(f"max({name}) AS {name}") for name in SALES_MEASURES]
    return editions.groupBy(*_AREA_MONTH_SCHEMA, "published_on").agg(*max_exprs)


def _merge_latest_figures(figures: DataFrame) -> DataFrame:
    latest_exprs = [
        max_by(name, "upsert_no").alias(name) for name in (*_FIGURE_SCHEMA, "upsert_no")
    ]
    return figures.groupBy(*_AREA_MONTH_SCHEMA, "product").agg(*latest_exprs)


SALES_EDITIONS = Table(
    "sales_editions",
    {
        **_AREA_MONTH_SCHEMA,
        "published_on": "date",
        **dict.fromkeys(SALES_MEASURES, "double"),
    },
    merge=_deduplicate_editions,
)
SALES_FIGURES = Table(
    "sales_figures",
    {
        **_AREA_MONTH_SCHEMA,
        "product": "string",
        **_FIGURE_SCHEMA,
        "upsert_no": "bigint",
    },
    merge=_merge_latest_figures,
)


def parse_editions(
    sheets: DataFrame, products: Collection[str] = SALES_MEASURES
) -> DataFrame:
    """Return one wide row per area, month and publication date, with each product's maximum."""
    max_exprs = [F.max(parse_number(col(name))).alias(name) for name in products]
    return (
        parse_monthly_rows(sheets)
        .groupBy(*_AREA_MONTH_SCHEMA, "published_on")
        .agg(*max_exprs)
    )


def get_latest_sheet(sheets: DataFrame, products: Collection[str]) -> DataFrame:
    """Return one wide row per area and month, with each product's latest non-null figure."""
    latest_exprs = [
        expr(
            f"max_by({name}, published_on) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in products
    ]
    return (
        parse_editions(sheets, products).groupBy(*_AREA_MONTH_SCHEMA).agg(*latest_exprs)
    )


def get_latest_figures(sheets: DataFrame, products: Collection[str]) -> DataFrame:
    """Unpivot ``get_latest_sheet`` to one row per product, null where no edition has a figure."""
    wide = get_latest_sheet(sheets, products)
    return wide.unpivot(
        list(_AREA_MONTH_SCHEMA), list(products), "product", "sales_value"
    )


def _build_product_structs(**fields: str) -> Column:
    """Build an array with one struct per measure, substituting it for ``{figure}`` in the SQL."""
    template = ", ".join(f"{sql} AS {field}" for field, sql in fields.items())
    structs = [
        f"struct('{name}' AS product, {template.format(figure=name)})"
        for name in SALES_MEASURES
    ]
    return expr(f"array({', '.join(structs)}) AS products")


def _explode_figures(monthly_sales: DataFrame) -> DataFrame:
    return require_fields(
        monthly_sales.select(*_AREA_MONTH_SCHEMA, inline("products")), ["sales_value"]
    )


def summarize_revisions(editions: DataFrame) -> DataFrame:
    """Return the latest and original figures and edition count per area, month and product.

    Products with no figure in any edition are omitted.
    """
    published_on_sql = "nvl2({figure}, published_on, NULL)"
    summaries = _build_product_structs(
        sales_value=f"max_by({{figure}}, {published_on_sql})",
        published_on=f"max({published_on_sql})",
        original_value=f"min_by({{figure}}, {published_on_sql})",
        editions="count({figure})",
    )
    return _explode_figures(editions.groupBy(*_AREA_MONTH_SCHEMA).agg(summaries))


def upsert_editions(sheets: DataFrame, store: Store) -> None:
    """Upsert editions, in any order, into the stored figures. Nulls never overwrite values.

    Editions are also stored, and affected months are recomputed from their full edition history,
    so reprocessing an edition leaves the figures unchanged.
    """
    incoming = materialize(parse_editions(sheets))
    existing = store.read(SALES_EDITIONS).join(
        incoming, list(_AREA_MONTH_SCHEMA), "semi"
    )
    figures = summarize_revisions(_deduplicate_editions(existing.unionByName(incoming)))
    versioned_figures = figures.withColumn("upsert_no", lit(store.version))
    store.commit(add={SALES_EDITIONS: incoming, SALES_FIGURES: versioned_figures})


def read_figures(store: Store) -> DataFrame:
    """Read the latest figures from the store."""
    return store.read(SALES_FIGURES).drop("upsert_no")


def impute_figures(sheets: DataFrame, years: Iterable[int] = SALES_YEARS) -> DataFrame:
    """Return the latest pump fuel figures, imputing nulls with the mean per area and product."""
    figures = filter_years(
        get_latest_figures(sheets, PRODUCT_CODES), "sales_month", years
    )
    figures = figures.withColumn("was_missing", isnull("sales_value"))
    imputed = impute_group_mean(
        figures, ["area_id", "product"], "sales_value", small_groups=True
    )
    return imputed.select(
        *_AREA_MONTH_SCHEMA,
        map_values(col("product"), PRODUCT_CODES).alias("fuelcode"),
        "product",
        "sales_value",
        (col("was_missing") & isnotnull("sales_value")).alias("imputed"),
    )


def find_inconsistent_totals(
    sheets: DataFrame, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Find totals in each distinct row that differ from their component sum beyond tolerance."""
    checks = [
        struct(
            lit(total).alias("total_name"),
            parse_number(col(total)).alias("stated_total"),
            reduce(add, [parse_number(col(name)) for name in components]).alias(
                "component_sum"
            ),
        )
        for total, components in TOTALS.items()
    ]
    return (
        parse_monthly_rows(drop_duplicate_rows(sheets))
        .select("area_id", "published_on", "sales_month", inline(array(*checks)))
        .filter(
            F.round(F.abs(col("stated_total") - col("component_sum")), 9) > tolerance
        )
    )


def compute_year_on_year(sheets: DataFrame) -> DataFrame:
    """Return each latest figure with its prior-year value, growth ratio and moving annual total."""
    window_prefix = "PARTITION BY area_id ORDER BY month_number RANGE BETWEEN"
    prior_year_window = f"OVER ({window_prefix} 12 PRECEDING AND 12 PRECEDING)"
    trailing_year_window = f"OVER ({window_prefix} 11 PRECEDING AND CURRENT ROW)"
    comparisons = _build_product_structs(
        sales_value="{figure}",
        prior_value=f"max({{figure}}) {prior_year_window}",
        last_twelve_sum=f"sum({{figure}}) {trailing_year_window}",
        last_twelve_count=f"count({{figure}}) {trailing_year_window}",
    )
    monthly_comparisons = (
        get_latest_sheet(sheets, SALES_MEASURES)
        .withColumn("month_number", year("sales_month") * 12 + month("sales_month"))
        .select(*_AREA_MONTH_SCHEMA, comparisons)
    )
    return _explode_figures(monthly_comparisons).select(
        *_AREA_MONTH_SCHEMA,
        "product",
        "sales_value",
        "prior_value",
        try_divide("sales_value", "prior_value").alias("growth_ratio"),
        when(col("last_twelve_count") == 12, col("last_twelve_sum")).alias(
            "annual_total"
        ),
    )


def melt_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the area sales sheets to long format for grouping and filtering.

    Returns one row per sheet row and product, for every edition. Non-numeric cells become null,
    and rows without a valid month are dropped.
    """
    sheets = read_input(spark, data_dir, "area_sales")
    return unpivot_sheet(sheets, ["area_id", "published_on"], SALES_MEASURES)


def upsert_sales_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track revisions to sales figures across editions.

    Returns one row per area, month and product, with the latest and original figures and the
    edition count. Editions from 2024 onward are upserted twice to simulate a redelivery.
    """
    store = Store(spark, output_dir)
    sheets = read_input(spark, data_dir, "area_sales")
    is_incremental = col("published_on") >= FIRST_UPSERT_DAY
    for batch_filter in (~is_incremental, is_incremental, is_incremental):
        upsert_editions(sheets.filter(batch_filter), store)
    return read_figures(store)


def impute_area_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each area's sales series for every pump fuel.

    Returns one row per area, fuel and published month of 2024 and 2025. Missing figures are filled
    with the area's mean for that fuel and flagged as ``imputed``.
    """
    return impute_figures(read_input(spark, data_dir, "area_sales"))


def area_sales_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published totals against their components to detect errors in the sales sheets.

    Returns one row per distinct sheet row and petrol, jet fuel or LPG total whose discrepancy
    exceeds the rounding tolerance. Totals with a missing component are skipped.
    """
    return find_inconsistent_totals(read_input(spark, data_dir, "area_sales"))


def area_sales_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year sales trends to control for seasonality.

    Returns one row per latest figure, with its ratio to the same month a year earlier and the
    trailing 12-month total, which is null unless all 12 months have a value.
    """
    return compute_year_on_year(read_input(spark, data_dir, "area_sales"))
