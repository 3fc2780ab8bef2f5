"""Export tables as folders of RFC 4180 CSV files for downstream tools."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.rows import conform_to_schema
from forecourt.schemas import Schema, to_ddl
from forecourt.sources.folders import Folder
from forecourt.sources.scratch import new_scratch_path, short_lived_scratch

# By default Spark escapes with a backslash, trims fields on write and puts a T in timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class CsvTable:
    """The definition of a published CSV table.

    Fields may contain newlines, so the files are not splittable. For a large table, set
    ``rows_per_file``; with 0, each task writes a single file regardless of its row count.
    """

    name: str
    schema: Schema = field(compare=False)
    rows_per_file: int = 0


class CsvFolders:
    """Reads and writes CSV tables under ``root``, which defaults to a new scratch folder.

    ``<root>/<name>`` only ever holds one version of a table. A new version is staged elsewhere
    and then swapped in. The previous version is deleted if this run wrote it, and is otherwise
    archived under ``<root>/_replaced``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "output"))
        self.root = self._folder.uri

    def is_complete(self, table: CsvTable) -> bool:
        """Return whether the table's folder contains Spark's ``_SUCCESS`` marker."""
        return self._folder.has(f"{table.name}/_SUCCESS")

    def replace(self, table: CsvTable, df: DataFrame) -> None:
        """Overwrite the table, with a header per file. Nulls and empty strings become empty fields."""
        writer = conform_to_schema(df, table.schema).write.options(**_CSV_OPTIONS)
        writer = writer.option("maxRecordsPerFile", table.rows_per_file)
        self._folder.publish(
            table.name, writer.option("timestampNTZFormat", _TIME_FORMAT).csv
        )

    def write_once(
        self, table: CsvTable, build_fn: Callable[[], DataFrame], force: bool = False
    ) -> bool:
        """Build and publish a table if it is incomplete or ``force`` is set; return True if built."""
        if self.is_complete(table) and not force:
            return False
        with short_lived_scratch(self.spark):
            self.replace(table, build_fn())
        return True

    def read(self, table: CsvTable) -> DataFrame:
        """Read a published table with its declared schema. A malformed record fails the read."""
        reader = self.spark.read.schema(to_ddl(table.schema)).options(**_CSV_OPTIONS)
        return reader.csv(f"{self.root}/{table.name}", multiLine=True, mode="FAILFAST")
