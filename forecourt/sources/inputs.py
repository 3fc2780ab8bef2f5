"""Read input tables, each stored as a Parquet file or folder named after the table."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import INPUT_TABLES, to_ddl


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
