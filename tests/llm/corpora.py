"""Small synthetic corpora and test helpers."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sql_specs import resolve_sql

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Names that collide with the operators' intermediate and output columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "key row count shard slot order slice salt base origin score languages lang_pred matches failures n_words n_lines "
    "n_dropped dropped node digest leads cell host path paths ids mix start length aside_text a.b"
).split() + ["odd `name`"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two\tWORDS",
    "  padded  words \x0b here\r\nand\x0cthere  ",
    "no-break space  em 　 wide line\x85next",
    "É é é ́x ΟΔΟΣ İstanbul ß",
    "漢字 かな 🙂🙂 \x00 nul",
    "it's <|endoftext|>  <|endoftext|>we'll 12345",
    "x" * 3000,
]


def words(
    seed: object, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    ]


def generate_text(
    seed: object, word_count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``word_count`` synthetic words, twelve per line."""
    tokens = words(seed, word_count, syllables)
    return "\n".join(
        " ".join(tokens[start : start + 12]) + "." for start in range(0, word_count, 12)
    )


def apply_random_edits(
    tokens: Sequence[str], edit_count: int, seed: object
) -> list[str]:
    """Return a copy of ``tokens`` with ``edit_count`` random substitutions, insertions or deletions."""
    rng = random.Random(str(seed))
    result = list(tokens)
    for index in sorted(rng.sample(range(len(tokens)), edit_count), reverse=True):
        new_token = f"new{rng.randrange(10**6)}"
        result[index : index + 1] = rng.choice(
            [[new_token], [new_token, result[index]], []]
        )
    return result


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    assert len(set(result.columns)) == len(result.columns)
    for row in result.collect():
        assert all(
            row[name] == "mine"
            for name in CONFLICTING_COLUMNS
            if name not in overwritten_columns
        )


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(resolve_sql(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
