"""CSV exports for spreadsheets and BI tools that cannot read partitioned Parquet."""

from pyspark.sql import DataFrame

from millwright.functions.cells import CSV_DIALECT


def export_csv(df: DataFrame, output_dir: str, name: str, files: int = 1) -> None:
    """Overwrite ``<name>_csv`` in the output folder with a CSV export, by default a single file regardless of size.

    Each file has a header and is written by one task. Increase ``files`` to write a large table in parallel.
    """
    writer = df.repartition(files).write.options(
        **CSV_DIALECT,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
    )
    writer.csv(f"{output_dir}/{name}_csv", mode="overwrite")
