"""Exact column profiling in a single table scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from millwright.functions.columns import any_of, present, safe_divide, total
from millwright.schemas import BOOLEAN, DATE, DOUBLE, INT, TELEMETRY, TEXT, TIME
from millwright.sources.tables import read_feed

# All columns are unpivoted into one DataFrame. Each value is cast losslessly into the field for its type group.
TYPE_GROUPS = {
    "text": (TEXT,),
    "number": (DOUBLE, INT),
    "time": (TIME, DATE),
    "truth": (BOOLEAN,),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with row, null and distinct counts, numeric range and mean, and max string length."""
    cells = df.select(
        F.inline(
            F.array(
                *(
                    _build_cell_struct(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts = cells.groupBy("index", *TYPE_GROUPS).agg(F.count("*").alias("rows"))
    column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "index"
    )

    row_count, number = F.col("rows"), F.col("number")
    has_value = any_of(map(present, TYPE_GROUPS))
    profile = (
        value_counts.unionByName(column_indexes, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(~has_value, row_count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            safe_divide(
                F.sum(number * row_count), F.sum(F.when(present(number), row_count))
            ).alias("mean_value"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    return profile.select(
        F.lit(df.columns)[F.col("index")].alias("column_name"), "*"
    ).drop("index")


def telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and distinct counts, numeric range and max string length for each raw telemetry column."""
    return profile_columns(read_feed(spark, data_dir, TELEMETRY))


def _build_cell_struct(index: int, field: StructField) -> Column:
    if not any(field.dataType in data_types for data_types in TYPE_GROUPS.values()):
        raise TypeError(f"cannot profile {field.simpleString()}")
    typed_columns = (
        (F.col(field.name) if field.dataType in data_types else F.lit(None))
        .cast(data_types[0])
        .alias(type_group)
        for type_group, data_types in TYPE_GROUPS.items()
    )
    return F.struct(F.lit(index).alias("index"), *typed_columns)
