"""A Parquet table store with atomic multi-table commits.

Spark writes every change to a new part folder, ``<root>/<table>/part=<id>``. A small versioned
manifest, written last, lists the parts that make up each table. Readers use the latest manifest,
so failed or interrupted writes are never visible and earlier versions stay readable. A store
supports one writer at a time. Nothing is overwritten or deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.rows import conform_to_schema, create_empty_df
from forecourt.schemas import Schema, to_ddl
from forecourt.session import (
    CONCURRENT_WRITER_SETTINGS,
    run_concurrently,
    session_settings,
)
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import new_scratch_path

# Compaction threshold: the number of parts in an upsert table, or in one tier of an append table.
MAX_UNMERGED_PARTS = 8

# Repeated in a part's name once per compaction level. The number of markers is the part's tier.
_COMPACTION_MARKER = "-packed"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Setting ``merge`` enables merge-on-read upserts. The function combines rows that share a key,
    and must be associative and commutative. New rows, already merged among themselves, are
    written separately and merged with existing rows at read time, so the cost of an upsert scales
    with the size of the change rather than the size of the table.

    Appends to an unpartitioned table use tiered compaction, so both the part count and write
    amplification grow logarithmically with the number of appends. Such a table's files are sorted
    by ``order_by``, so filters on those columns can skip row groups and pages.

    With ``rebalance`` disabled, a partitioned table is written without a shuffle, and each task
    writes a file to every partition it has rows for. This suits a few partitions loaded from a
    scan of stored rows. ``compression`` overrides the session's Parquet codec.
    """

    name: str
    schema: Schema = field(compare=False)
    partition_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    order_by: tuple[str, ...] = ()
    rebalance: bool = True
    compression: str | None = None


@dataclass(frozen=True)
class StagedPart:
    """A written part that is invisible to readers until committed, and a DataFrame of its rows."""

    part: str
    rows: DataFrame


class Store:
    """A set of tables stored under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "output"))
        self.root = self._folder.uri
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self.version = self._newest_version()
        manifest = {"parts": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                self._manifests.read_text(_manifest_name(self.version))
            )
        self._parts: dict[str, list[str]] = manifest["parts"]
        self.notes: dict = manifest["notes"]

    def _newest_version(self) -> int:
        """Binary search for the latest version. Versions have no gaps, so no listing is needed."""

        def is_unused(version: int) -> bool:
            return not self._manifests.has(_manifest_name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def folders(self, table: Table) -> list[str]:
        """Return the table's current part folders, for tools that read the files directly."""
        return [f"{self.root}/{part}" for part in self._parts.get(table.name, [])]

    def unused_folders(self) -> list[str]:
        """Return replaced or uncommitted part folders for a retention job to delete.

        Deletion is safe once no writer is active and no reader is using an earlier version.
        """
        referenced = {
            f"{self.root}/{part}" for parts in self._parts.values() for part in parts
        }
        return [
            folder
            for folder in self._folder.matching("*/part=*")
            if folder not in referenced
        ]

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later commits; empty if never written."""
        parts = self._parts.get(table.name, [])
        df = self._scan(table, parts)
        return (
            conform_to_schema(table.merge(df), table.schema)
            if table.merge and len(parts) > 1
            else df
        )

    def draft(self, table: Table, df: DataFrame) -> StagedPart:
        """Stage rows so they can be read and validated before being committed to the table."""
        part = self._write_part(table, df)
        return StagedPart(part, self._scan(table, [part]))

    def commit(
        self,
        replace: Mapping[Table, DataFrame | StagedPart] | None = None,
        add: Mapping[Table, DataFrame | StagedPart] | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Replace some tables and add rows to others in a single atomic commit.

        ``notes`` is small metadata, such as the last ID used, that must be committed with the data.
        """
        writes = {
            table.name: partial(write, table, data)
            for write, tables in (
                (self._parts_replaced, replace),
                (self._parts_added_to, add),
            )
            for table, data in (tables or {}).items()
        }
        is_partitioned = any(
            table.partition_by for table in (*(replace or ()), *(add or ()))
        )
        with session_settings(
            self.spark, CONCURRENT_WRITER_SETTINGS if is_partitioned else {}
        ):
            parts = self._parts | dict(
                zip(writes, run_concurrently(self.spark, *writes.values()))
            )
        manifest = {"parts": parts, "notes": {**self.notes, **(notes or {})}}
        self._manifests.write_new_text(
            _manifest_name(self.version + 1), json.dumps(manifest)
        )
        self.version += 1
        self._parts, self.notes = parts, manifest["notes"]

    def initialize(self, table: Table, build: Callable[[], DataFrame]) -> None:
        """Populate a table from ``build()`` unless it has already been committed."""
        if table.name not in self._parts:
            self.commit(replace={table: build()})

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{table.name}")
        folders = [f"{self.root}/{part}" for part in parts]
        return (
            reader.schema(to_ddl(table.schema)).parquet(*folders).select(*table.schema)
        )

    def _parts_replaced(self, table: Table, data: DataFrame | StagedPart) -> list[str]:
        return [self._part_of(table, data)]

    def _parts_added_to(self, table: Table, data: DataFrame | StagedPart) -> list[str]:
        retained = self._parts.get(table.name, [])
        to_compact = []
        tier = 0
        if table.partition_by:
            return [*retained, self._part_of(table, data)]
        limit = MAX_UNMERGED_PARTS
        while len(retained) >= limit and (
            table.merge or retained[-limit].count(_COMPACTION_MARKER) == tier
        ):
            retained, to_compact, tier = (
                retained[:-limit],
                retained[-limit:] + to_compact,
                tier + 1,
            )
        if not to_compact:
            return [*retained, self._part_of(table, data)]
        new_rows = data.rows if isinstance(data, StagedPart) else data
        combined = self._scan(table, to_compact).unionByName(
            conform_to_schema(new_rows, table.schema)
        )
        return [
            *retained,
            self._write_part(
                table, table.merge(combined) if table.merge else combined, tier
            ),
        ]

    def _part_of(self, table: Table, data: DataFrame | StagedPart) -> str:
        return (
            data.part if isinstance(data, StagedPart) else self._write_part(table, data)
        )

    def _write_part(self, table: Table, df: DataFrame, tier: int = 0) -> str:
        part = f"{table.name}/part=v{self.version + 1}-{uuid4().hex[:12]}{_COMPACTION_MARKER * tier}"
        df = conform_to_schema(df, table.schema)
        if table.partition_by and table.rebalance:
            # Rebalancing avoids small files and splits partitions that are too large for one task.
            df = df.hint("rebalance", *table.partition_by)
        elif table.order_by and tier:
            df = df.orderBy(*table.order_by)
        elif table.order_by:
            # A global sort needs an extra sampling pass, so defer it until compaction.
            df = df.hint("rebalance", *table.order_by).sortWithinPartitions(
                *table.order_by
            )
        elif tier:
            df = df.hint("rebalance")
        df.write.parquet(
            f"{self.root}/{part}",
            partitionBy=list(table.partition_by) or None,
            compression=table.compression,
        )
        return part


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
