"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import quoted

PASSTHROUGH_PREFIX = "aside_"
ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def id_as_long(name: str = "doc_id") -> Column:
    return F.col(name).cast("long").alias(name)


def row_key() -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        id_as_long(),
        F.xxhash64("text").alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns with the same names.

    The struct is unpacked with a generator. Catalyst cannot push a filter through it, so it is never evaluated twice.
    """
    other_cols = map(quoted, df.drop(*field_names).columns)
    return df.select(*other_cols, F.inline(F.array(struct)).alias(*field_names))


def prefix_passthrough_columns(df: DataFrame) -> list[Column]:
    """Alias the input columns with a prefix so they cannot collide with an operator's intermediate columns."""
    return [quoted(name).alias(PASSTHROUGH_PREFIX + name) for name in df.columns]


def restore_passthrough_columns(df: DataFrame) -> list[Column]:
    """Return the columns aliased by ``prefix_passthrough_columns`` under their original names."""
    return [
        quoted(name).alias(name.removeprefix(PASSTHROUGH_PREFIX))
        for name in df.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    ]
