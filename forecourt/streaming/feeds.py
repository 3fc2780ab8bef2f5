"""Read feed folders as streams, and backfill streams from archived tables."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.times import period_number
from forecourt.operators.rows import (
    POSITION_COLUMN,
    build_pushdown_filter,
    drop_duplicate_rows,
    in_groups,
    compute_group_sizes,
    union_by_name,
)
from forecourt.plans.feed import UPDATE_COLUMNS, filter_valid_updates
from forecourt.schemas import Schema, to_ddl
from forecourt.session import CONCURRENT_WRITER_SETTINGS, session_settings
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import materialize
from forecourt.sources.store import Store, Table
from forecourt.streaming.sinks import TableWrites, run_available_now, build_store_writer

Writer = Callable[[DataFrame, Store], DataStreamWriter]

DEFAULT_DELIVERY_COUNT = 3

# Avoid another shuffle when both sides are already co-partitioned on a subset of the join keys.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

# The backlog and each batch's new rows are working copies of the whole feed, so compress them well.
_ZSTD_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

SEEN_UPDATES = Table(
    "seen_updates",
    {"published_day": "int", "update_id": "bigint"},
    order_by=("published_day",),
)


def read_feed(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders.

    Each micro-batch reads all new files. A size limit would split a delivery by file, out of order.
    """
    return spark.readStream.schema(to_ddl(schema)).parquet(
        folder, recursiveFileLookup=True
    )


def deduplicate_across_batches(
    store: Store,
    seen_table: Table,
    target: Callable[[DataFrame], TableWrites] | Table,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    derived: Mapping[str, Column] | None = None,
) -> Callable[[DataFrame], TableWrites]:
    """Build a batch handler that passes each row to ``target`` once, even with late duplicates.

    ``seen_table`` holds the deduplication keys and is committed with the output. It is sorted by a
    scope column that all duplicates share, such as day or file. Each batch reads only the row
    groups for its own scopes, so its cost does not grow with history and no watermark is needed.

    ``prepare`` is applied to the new rows after the shuffle. If it adds or changes columns of
    ``seen_table``, ``derived`` provides the expressions that compute them from an incoming row.

    For a plain append, pass the destination table as ``target``. New rows are then written directly
    to its next part, whose files also contain the ``seen_table`` columns until compaction.
    """
    (scope_column,) = seen_table.order_by
    id_columns = [name for name in seen_table.schema if name != scope_column]
    key_exprs = {name: col(name) for name in seen_table.schema} | dict(derived or {})
    keys = [
        when(isnull("_seen"), key_exprs[name]).otherwise(col("_seen")[name])
        for name in (scope_column, *id_columns)
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        incoming = drop_duplicate_rows(df.filter(isnull("_seen")).drop("_seen"))
        keyed = incoming.withColumns({name: key_exprs[name] for name in id_columns})
        seen_keys = df.filter(isnotnull("_seen")).select(POSITION_COLUMN, "_seen.*")
        return keyed.join(
            seen_keys.hint("shuffle_hash"), [POSITION_COLUMN, *id_columns], "anti"
        )

    def process_batch(batch: DataFrame) -> TableWrites:
        seen_keys, counts = store.read(seen_table), None
        if store.folders(seen_table):
            # Every batch scan reads all columns, so share one scan for the filter and group sizes.
            scope_counts = materialize(
                batch.groupBy(key_exprs[scope_column].alias(scope_column)).count()
            )
            seen_keys = seen_keys.filter(
                build_pushdown_filter(scope_counts, scope_column)
            )
            counts = scope_counts.union(seen_keys.select(scope_column, lit(1)))
        combined = union_by_name([batch, seen_keys.select(struct("*").alias("_seen"))])
        group_sizes = compute_group_sizes(combined, keys, counts)
        with session_settings(
            batch.sparkSession,
            _COPARTITIONED_JOIN_SETTINGS | _ZSTD_COMPRESSION_SETTINGS,
        ):
            new_rows = prepare(
                in_groups(combined, keys, deduplicate, group_sizes).select(
                    *batch.columns
                )
            )
            if isinstance(target, Table):
                target_with_keys = replace(
                    target, schema={**target.schema, **seen_table.schema}
                )
                staged = store.draft(target_with_keys, new_rows)
                return {target: staged, seen_table: staged.rows}
            new_rows = materialize(new_rows)
        return {**target(new_rows), seen_table: new_rows}

    return process_batch


def build_valid_updates_writer(
    updates: DataFrame,
    store: Store,
    name: str,
    build_writes: Callable[[DataFrame], TableWrites],
    *extra_columns: str,
) -> DataStreamWriter:
    """Build a store writer whose batches contain only valid, deduplicated updates."""
    published_day = unix_date(col("published_at").cast("date")).alias("published_day")
    valid_updates = filter_valid_updates(updates).select(
        *UPDATE_COLUMNS, *extra_columns, published_day
    )
    return build_store_writer(
        valid_updates,
        store,
        name,
        deduplicate_across_batches(store, SEEN_UPDATES, build_writes),
    )


def assign_delivery_number(
    archive: DataFrame, time_column: str | None, deliveries: int
) -> Column:
    """Assign rows to similarly sized deliveries by ``time_column``, or round-robin without one."""
    if time_column is None:
        return monotonically_increasing_id() % deliveries
    seconds = period_number(col(time_column), 1)
    quantiles = [number / deliveries for number in range(1, deliveries + 1)]
    (cutoffs,) = archive.agg(percentile_approx(seconds, quantiles, 100)).first()
    return sum(
        ((seconds > cutoff).cast("int") for cutoff in (cutoffs or [])[:-1]), lit(0)
    )


def backfill(
    archive: DataFrame,
    writer: Writer,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> Store:
    """Replay an archived table through a streaming writer in several deliveries; return its store.

    Deliveries are ordered by ``published_at`` if present. The stream stops after each delivery and
    resumes from its checkpoint for the next, as it does when run on a schedule.

    The archive is read on the first call only. Calling again with the same ``output_dir`` resumes
    an interrupted backfill and processes any new files in ``<output_dir>/feed``.
    """
    spark = archive.sparkSession
    root = Folder(spark, Store(spark, output_dir).root)
    feed = Folder(spark, f"{root.uri}/feed").create()

    def run_stream() -> None:
        stream = read_feed(spark, feed.uri, dict(archive.dtypes))
        run_available_now(spark, writer(stream, Store(spark, root.uri)))

    if root.has("_backlog"):
        run_stream()
    else:
        _write_backlog(archive, root, deliveries)
    pending = sorted(
        int(path.rpartition("=")[2]) for path in root.matching("_backlog/delivery=*")
    )
    for number in pending:
        root.move(f"_backlog/delivery={number}", f"feed/delivery-{number}")
        run_stream()
    return Store(spark, root.uri)


def _write_backlog(archive: DataFrame, root: Folder, deliveries: int) -> None:
    time_column = "published_at" if "published_at" in archive.columns else None
    backlog = archive.withColumn(
        "delivery", assign_delivery_number(archive, time_column, deliveries)
    )
    staging_path = f"_drafts/backlog-{uuid4().hex[:12]}"
    with session_settings(
        archive.sparkSession, CONCURRENT_WRITER_SETTINGS | _ZSTD_COMPRESSION_SETTINGS
    ):
        backlog.write.parquet(f"{root.uri}/{staging_path}", partitionBy="delivery")
    root.move(staging_path, "_backlog")
