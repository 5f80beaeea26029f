"""Read and write a corpus as flat files of token ids that a training job can memory-map.

A token directory contains shards in ascending ``doc_id`` order. Each shard is three headerless little-endian arrays:

- ``NAME.tokens``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``NAME.offsets``: unsigned 64-bit token offsets into that file, one per document plus the end offset;
- ``NAME.docs``: signed 64-bit document ids. Documents with a null id come first and have no entry.

The ``manifest`` Parquet table lists the shards and their base offsets (prefix sums over the preceding shards).
It is committed last, so orphaned files from a lost executor are never read.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import null_to_zero
from millwright.llm.files import (
    unique_attempt_name,
    create,
    open_memory_mapped,
    read_flat_array,
)
from millwright.llm.rows import id_as_long, text_or_empty
from millwright.llm.tasks import CHUNK_BYTES, Batches, split_batches, map_batches
from millwright.llm.tokenizer import worker_encoder
from millwright.operators.staging import stage
from millwright.sources.folders import Folder

SHARD_COLUMNS = "shard int, name string, dtype string, n_documents long, n_tokens long"
DOCUMENT_COLUMNS = "doc_id long, start long, n_tokens long"
TOKENS_PER_READ = 1 << 21


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write to ``path``, which must not have a manifest yet.

    Null or empty text produces only ``end_id``. Null ids come first; rows with duplicate ids are all written,
    ordered by text hash. Empty input produces an empty manifest. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select(id_as_long(), text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = stage(
        map_batches(
            sorted_df,
            partial(_write_shard, folder.uri, tokenizer, end_id),
            SHARD_COLUMNS,
        )
    )

    # This window sees only one row per Spark partition, regardless of corpus size.
    preceding_window = (
        Window.partitionBy("dtype")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_sums = {
        "token_base": F.sum("n_tokens"),
        "document_base": F.sum("n_documents"),
    }
    manifest = shards.withColumns(
        {
            name: null_to_zero(total.over(preceding_window))
            for name, total in offset_sums.items()
        }
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (corpus-wide token offset), ``n_tokens`` and ``ids``."""
    return _read_token_shards(spark, path, "ids", "array<int>", _to_lists)


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32."""
    return _read_token_shards(spark, path, "ids_crc32", "long", _to_checksums)


def _write_shard(
    folder: str, tokenizer: str, end_id: int, batches: Batches
) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = worker_encoder(tokenizer)
    shard = TaskContext.get().partitionId()
    name = unique_attempt_name(f"shard-{shard:06d}")
    n_documents = 0
    n_tokens = 0
    with (
        create(f"{folder}/{name}.tokens") as tokens_file,
        create(f"{folder}/{name}.offsets") as offsets_file,
        create(f"{folder}/{name}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in split_batches(chain([first_batch], batches), 2 * CHUNK_BYTES):
            ids, bounds = encoder.encode(batch["text"], end_id)
            tokens_file.write(ids)
            offsets_file.write((n_tokens + bounds[1:]).astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
    manifest_entry = {
        "shard": shard,
        "name": name,
        "dtype": encoder.dtype.str,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield {column: [value] for column, value in manifest_entry.items()}


def _read_token_shards(
    spark: SparkSession,
    path: str,
    output_col: str,
    output_type: str,
    convert_ids: Callable,
) -> DataFrame:
    folder = Folder(spark, path).uri

    def read_shards(batches: Batches) -> Iterator[dict]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_cols, ids, bounds in _read_shard(
                f"{folder}/{shard['name']}", shard["dtype"], shard["token_base"]
            ):
                yield doc_cols | {output_col: convert_ids(ids, bounds)}

    manifest = spark.read.parquet(f"{path}/manifest")
    shards = manifest.repartitionById(max(manifest.count(), 1), "shard")
    return map_batches(
        shards, read_shards, f"{DOCUMENT_COLUMNS}, {output_col} {output_type}"
    )


def _read_shard(
    path_prefix: str, dtype: str, token_base: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield a shard in chunks of (document columns, concatenated token ids, document offsets into those ids)."""
    offsets = read_flat_array(f"{path_prefix}.offsets", "<u8").astype(np.int64)
    non_null_doc_ids = read_flat_array(f"{path_prefix}.docs", "<i8")
    doc_ids = pa.concat_arrays(
        [
            pa.nulls(len(offsets) - 1 - len(non_null_doc_ids), pa.int64()),
            pa.array(non_null_doc_ids),
        ]
    )
    chunk_starts = np.flatnonzero(
        np.diff(offsets[:-1] // TOKENS_PER_READ, prepend=-1)
    ).tolist()
    with open_memory_mapped(f"{path_prefix}.tokens") as tokens_file:
        for start, end in pairwise([*chunk_starts, len(doc_ids)]):
            bounds = offsets[start : end + 1] - offsets[start]
            ids = np.frombuffer(
                tokens_file.read_buffer(int(bounds[-1]) * np.dtype(dtype).itemsize),
                dtype,
            )
            global_offsets = token_base + offsets[start:end]
            yield {
                "doc_id": doc_ids[start:end],
                "start": global_offsets,
                "n_tokens": np.diff(bounds),
            }, ids, bounds


def _to_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))


def _to_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
    ids_uint32 = ids.astype("<u4")
    return [
        zlib.crc32(ids_uint32[start:end]) for start, end in pairwise(bounds.tolist())
    ]
