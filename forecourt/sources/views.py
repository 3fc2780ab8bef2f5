"""Run SQL against DataFrames registered as temporary views."""

from pyspark.sql import DataFrame, SparkSession


def run_sql_with_views(
    spark: SparkSession, statement: str, /, **views: DataFrame
) -> DataFrame:
    """Run a Spark SQL statement with each of ``views`` registered under its keyword name.

    The views exist only for this statement; any temporary views they shadow are restored.
    """
    catalog = spark.catalog
    shadowed_views = {
        name: spark.table(name)
        for name in views
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            # Dropping a view uncaches its plan, so add a no-op filter to give it a distinct plan.
            df.filter("true").createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in views:
            catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createOrReplaceTempView(name)
