"""Ingest CSV files and workbooks from a landing folder into a single all-string schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import split

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.lookup import Lookup
from forecourt.operators.rows import collect_metrics
from forecourt.schemas import Schema, to_ddl
from forecourt.session import session_settings
from forecourt.sources.decoders import tasks
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import materialize

# CSV files larger than this are split across multiple tasks.
SPLIT_BYTES = 64 * 1024 * 1024

FILE_OUTCOME_SCHEMA: Schema = {
    "file_name": "string",
    "byte_count": "bigint",
    "status": "string",
    "record_count": "bigint",
    "missing_columns": "string",
    "extra_headings": "int",
    "reason": "string",
}

LANDED_FILE_SCHEMA: Schema = {
    "file_name": "string",
    "stored_name": "string",
    "extension": "string",
    "byte_count": "bigint",
}

_SPLIT_OUTCOME_TYPE = f"struct<{to_ddl(FILE_OUTCOME_SCHEMA)}>"


@dataclass(frozen=True)
class Delivery:
    """The result of reading a set of files.

    ``records`` has ``file_name``, ``row_no`` (workbooks only) and the string columns, and excludes
    files with any failed split. ``outcomes`` has one ``FILE_OUTCOME_SCHEMA`` row per file.
    ``decoded_counts`` has the ``file_name`` and record ``count`` of every split, even failed ones.
    """

    records: DataFrame
    outcomes: DataFrame
    decoded_counts: DataFrame


def land_files(files: DataFrame, folder: str) -> None:
    """Write rows of ``file_name`` and ``file_bytes`` to a folder as files, on the executors."""
    spark = files.sparkSession
    write_fn = partial(tasks.write_files, folder=Folder(spark, folder).create().uri)
    written = files.select("file_name", "file_bytes").mapInArrow(
        write_fn, "file_name string"
    )
    # Each row holds a whole file, so the default batch of 4,096 rows might not fit in memory.
    with session_settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "4"}):
        written.write.format("noop").mode("append").save()


def list_landed(spark: SparkSession, folder: str) -> DataFrame:
    """List the names, lowercase ``extension`` and ``byte_count`` of a folder's current files.

    Spark's file sources skip empty files and names that start with ``_`` or a dot.
    Listing is a single file system call, so it runs in one task; the files are read in parallel.
    """
    list_fn = partial(tasks.list_files, folder=Folder(spark, folder).uri)
    return materialize(
        spark.range(1, numPartitions=1).mapInArrow(list_fn, to_ddl(LANDED_FILE_SCHEMA))
    )


def describe_landed(files: DataFrame, folder: str) -> DataFrame:
    """Return the same metadata as ``list_landed``, given ``stored_name`` and ``byte_count``."""
    describe_fn = partial(
        tasks.describe_files, folder=Folder(files.sparkSession, folder).uri
    )
    # Coalesce because Spark plans a task for every few dozen files, as if reading their contents.
    num_partitions = files.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.select("stored_name", "byte_count").coalesce(num_partitions)
    return materialize(file_sizes.mapInArrow(describe_fn, to_ddl(LANDED_FILE_SCHEMA)))


def read_by_position(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read one file's leading columns, ignoring header names. Raise if the file is malformed."""
    folder, name = split(Folder(spark, path).uri)
    file = list_landed(spark, folder).where(col("stored_name") == name)
    delivery = read_files(file, folder, columns, by_position=True)
    outcome = delivery.outcomes.first()
    if outcome is None:
        raise FileNotFoundError(path)
    if outcome.reason or outcome.missing_columns:
        raise ValueError(
            f"{path}: {outcome.reason or 'no column for ' + outcome.missing_columns}"
        )
    return delivery.records.select(*columns)


def read_files(
    files: DataFrame,
    folder: str,
    columns: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
    by_position: bool = False,
) -> Delivery:
    """Decode files listed by ``list_landed``, choosing the reader by extension.

    Header fields map to the lowercase ``columns`` by name, unless ``by_position`` is set. Only file
    metadata is shuffled: each task streams its files, or its splits of a large CSV file, directly
    from storage.
    """
    size_stats = collect_metrics(
        files, total=F.sum("byte_count"), largest=F.max("byte_count")
    )
    spark = files.sparkSession
    uri = Folder(spark, folder).uri
    num_partitions = max(
        spark.sparkContext.defaultParallelism, size_stats["total"] // SPLIT_BYTES + 1
    )

    is_large_csv = col("extension").isin(*tasks.CSV_EXTENSIONS) & (
        col("byte_count") > split_bytes
    )
    splits = files.where(~is_large_csv).selectExpr(
        "*",
        "0 AS start",
        "byte_count AS end",
        "false AS starts_quoted",
        "false AS unclosed",
    )
    if size_stats["largest"] > split_bytes:
        splits = splits.unionByName(
            _plan_splits(files.where(is_large_csv), uri, split_bytes, num_partitions)
        )

    string_columns = dict.fromkeys(columns, "string")
    schema = StructType.fromDDL(
        to_ddl(
            {
                "file_name": "string",
                "row_no": "int",
                **string_columns,
                "outcome": _SPLIT_OUTCOME_TYPE,
            }
        )
    )
    options = {
        "columns": columns,
        "by_position": by_position,
        "out": to_arrow_schema(schema),
    }
    decode_fn = partial(tasks.decode_pieces, folder=uri, **options)
    decoded = materialize(
        splits.repartition(num_partitions).mapInArrow(decode_fn, schema)
    )

    # Outcomes are interleaved with the records. Materialize them to avoid a full scan on each use.
    split_outcomes = materialize(
        decoded.where(isnotnull("outcome")).select("outcome.*")
    )
    counts = split_outcomes.select("file_name", col("record_count").alias("count"))
    failed_files = split_outcomes.where(isnotnull("reason")).select("file_name")
    records = decoded.where(isnull("outcome")).drop("outcome")
    valid_records = Lookup(failed_files, ["file_name"], fact_counts=counts).join_to(
        records, "anti"
    )
    return Delivery(valid_records, _aggregate_file_outcomes(split_outcomes), counts)


def _plan_splits(
    files: DataFrame, uri: str, split_bytes: int, num_partitions: int
) -> DataFrame:
    """Split CSV files into byte ranges and determine which start inside a quoted field.

    Splits are scanned in parallel for both initial quote states. Each split sets, toggles or
    preserves the state, so its end state is the last state set, with any later toggles applied.
    A file that ends inside quotes keeps only its first split, marked ``unclosed``, so that it
    fails without being read again.
    """
    offsets = sequence(lit(0), col("byte_count") - 1, lit(split_bytes))
    splits = files.withColumn("start", explode(offsets))
    splits = splits.withColumn("end", col("start") + split_bytes)
    scanned = splits.repartition(num_partitions).mapInArrow(
        partial(tasks.scan_quotes, folder=uri),
        to_ddl(
            {**dict(splits.dtypes), "from_outside": "boolean", "from_inside": "boolean"}
        ),
    )
    window = Window.partitionBy("file_name").orderBy("start")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outside = col("from_outside")
    inside = col("from_inside")
    flipped = col("flipped")
    base_state = last(
        when(outside == inside, outside != flipped), ignorenulls=True
    ).over(window)
    return (
        scanned.withColumn("flipped", count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumn("ends_quoted", coalesce(base_state, lit(False)) != flipped)
        .withColumn("starts_quoted", lag("ends_quoted", default=False).over(window))
        .withColumn("unclosed", last("ends_quoted").over(full_window))
        .where(~col("unclosed") | (col("start") == 0))
        .select(*splits.columns, "starts_quoted", "unclosed")
    )


def _aggregate_file_outcomes(split_outcomes: DataFrame) -> DataFrame:
    """Aggregate split outcomes by file. A file fails if any of its splits failed."""
    is_loaded = F.min("reason").isNull()
    return split_outcomes.groupBy("file_name", "byte_count").agg(
        when(is_loaded, "loaded").otherwise("failed").alias("status"),
        when(is_loaded, F.sum("record_count")).alias("record_count"),
        when(is_loaded, F.min("missing_columns")).alias("missing_columns"),
        when(is_loaded, F.min("extra_headings")).alias("extra_headings"),
        F.min("reason").alias("reason"),
    )
