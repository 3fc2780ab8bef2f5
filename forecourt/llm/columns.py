"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    regexp_count,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count the sorted ``bounds`` less than ``value`` by binary search, returning 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def pack_row(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest ``df`` in a ``row`` struct to avoid name collisions, and add ``working_columns``."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def with_packed_text_emptied(df: DataFrame, text_column: str) -> DataFrame:
    """Clear the text field in ``row`` to avoid duplicating text held in a working column."""
    return df.withColumn("row", col("row").withField(text_column, lit("")))


def unpack_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Undo ``pack_row`` and add ``result_columns``, replacing same-named input columns in place."""
    new_columns = {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    columns = [
        new_columns.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*columns, *new_columns.values())


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    packed_df = pack_row(df, found=struct)
    field_names = packed_df.schema["found"].dataType.names
    return unpack_row(packed_df, **{name: col("found")[name] for name in field_names})
