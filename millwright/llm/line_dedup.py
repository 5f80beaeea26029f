"""Cross-document line deduplication using an index of each line's document frequency.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are only ever shuffled as 128-bit
hashes. Each index shard is a minimal perfect hash function that maps its hashes to positions in three arrays:
a 64-bit fingerprint, the document count, and the maximum ``doc_id`` among those documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millwright.functions.columns import alias_all, null_to_zero
from millwright.llm.files import unique_attempt_name, read_arrays, write_arrays
from millwright.llm.perfect_hash import PerfectHash
from millwright.llm.rows import (
    PASSTHROUGH_PREFIX,
    evaluate_once,
    id_as_long,
    restore_passthrough_columns,
    row_key,
    prefix_passthrough_columns,
    text_or_empty,
)
from millwright.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from millwright.operators.lookups import get_broadcast_threshold, join_lookup
from millwright.operators.staging import stage, stage_with_metrics
from millwright.sources.folders import Folder, scratch_path

LINES_PER_SHARD = 1_000_000
MAX_OPEN_SHARDS = 4
NULL_ID_SENTINEL = np.iinfo(np.int64).min
HASH_COLUMNS = "high long, low long"


@dataclass(frozen=True)
class LineIndex:
    """Sharded index of the line keys found in multiple documents. A missing key occurs in only one document."""

    min_length: int
    n_shards: int
    files: dict[int, str]
    size: int

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the document count and maximum ``doc_id`` for each line hash from the indexed corpus."""
        counts = np.ones(len(hashes), np.uint32)
        max_doc_ids = np.full(len(hashes), NULL_ID_SENTINEL)
        shards = hashes[:, 0].view(np.int64) % self.n_shards
        for shard in self.files.keys() & np.unique(shards).tolist():
            perfect_hash, arrays = _open_shard(self.files[shard])
            indices = np.flatnonzero(shards == shard)
            slots = perfect_hash.slots(hashes[indices])
            found = (slots >= 0) & (arrays["fingerprints"][slots] == hashes[indices, 1])
            counts[indices[found]], max_doc_ids[indices[found]] = (
                arrays["counts"][slots[found]],
                arrays["owners"][slots[found]],
            )
        return counts, max_doc_ids


def build_line_index(
    docs: DataFrame, min_length: int = 40, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index the document counts of keys with at least ``min_length`` code points. Executors build and write the shards."""
    spark = docs.sparkSession
    texts = docs.select(id_as_long(), text_or_empty())
    hashes = map_batches(
        texts,
        partial(_emit_distinct_hashes, min_length),
        f"doc_id long, {HASH_COLUMNS}",
    )
    line_counts = hashes.groupBy("high", "low").agg(
        *alias_all(count=F.count("*"), owner=F.max("doc_id"))
    )
    repeated = stage_with_metrics(
        line_counts.where(F.col("count") > 1), lines=F.count("*")
    )
    n_shards = repeated.metrics["lines"] // lines_per_shard + 1
    index_uri = Folder(spark, scratch_path(spark, "line-index")).uri

    def write_shard(shard_key: tuple, lines: pa.Table) -> pa.Table:
        file = f"{index_uri}/{unique_attempt_name('shard')}.arrow"
        return pa.table(
            {
                "shard": [shard_key[0].as_py()],
                "file": [file],
                "size": [write_arrays(file, _build_shard_arrays(lines))],
            }
        )

    by_shard = repeated.frame.withColumn(
        "shard", F.pmod("high", F.lit(n_shards))
    ).groupBy("shard")
    manifest = by_shard.applyInArrow(
        write_shard, "shard long, file string, size long"
    ).collect()
    return LineIndex(
        min_length,
        n_shards,
        {row.shard: row.file for row in manifest},
        sum(row.size for row in manifest),
    )


def drop_repeated_lines(
    docs: DataFrame, index: LineIndex | None = None, min_documents: int = 5
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents, except in the one with the highest ``doc_id``.

    All rows are kept, with ``text`` updated. ``n_lines`` (the original count) and ``n_dropped`` are added or replaced.
    If the index fits within the broadcast threshold, each task memory-maps it and the documents are not shuffled.
    Otherwise, the hashes are shuffled by shard and only the line numbers to drop are joined back.

    A null or empty text counts as one empty line and is left unchanged. Each row counts as a document, so duplicate
    rows are counted separately and all keep or drop the same lines. Null ids sort lowest. Empty input returns no rows.
    """
    marked = _marked(
        docs.drop("n_lines", "n_dropped"),
        index or build_line_index(docs),
        min_documents,
    )
    counts = {
        "n_lines": F.size(F.split("text", "\n")),
        "n_dropped": null_to_zero(F.array_size("dropped")),
    }
    return marked.select(
        *restore_passthrough_columns(marked),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def without_repeated_lines(
    docs: DataFrame, index: LineIndex | None = None, min_documents: int = 5
) -> DataFrame:
    """Drop lines like ``drop_repeated_lines``, but omit the count columns so that only ``text`` changes."""
    marked = _marked(docs, index or build_line_index(docs), min_documents)
    return marked.select(restore_passthrough_columns(marked))


def _marked(docs: DataFrame, index: LineIndex, min_documents: int) -> DataFrame:
    """Return the full ``text``, its ``dropped`` line numbers, and the passthrough columns with those lines removed."""
    rows = docs.select(*prefix_passthrough_columns(docs), id_as_long(), text_or_empty())
    if index.size <= get_broadcast_threshold(docs):
        find_dropped_lines = partial(_probe_map_side, index, min_documents)
        marked = with_computed_columns(
            rows, find_dropped_lines, "dropped array<int>", "text", "doc_id"
        )
    else:
        rows = rows.withColumn("key", row_key())
        dropped_lines = _probe_by_shard(
            rows.select("key", "text"), index, min_documents
        )
        marked = join_lookup(rows, dropped_lines, ["key"], "left", unique_keys=True)

    def rebuild_text(lines: Column) -> Column:
        retained_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.concat_ws(
            "\n",
            F.transform(retained_line_numbers, lambda line_number: lines[line_number]),
        )

    deduplicated_text = F.when(
        F.array_size("dropped") > 0, evaluate_once(F.split("text", "\n"), rebuild_text)
    )
    return marked.withColumn(
        f"{PASSTHROUGH_PREFIX}text",
        deduplicated_text.otherwise(F.col(f"{PASSTHROUGH_PREFIX}text")),
    )


def _probe_map_side(
    index: LineIndex, min_documents: int, texts: pa.Array, doc_ids: pa.Array
) -> dict:
    doc_indices, line_numbers, hashes = _hash_lines(texts, index.min_length)
    drop_mask = _should_drop(index, min_documents, hashes, doc_ids.take(doc_indices))
    offsets = (
        doc_indices[drop_mask].searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
    )
    return {"dropped": pa.ListArray.from_arrays(offsets, line_numbers[drop_mask])}


def _probe_by_shard(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the ``dropped`` line numbers for each row ``key`` that has lines to drop."""
    line_schema = f"key {texts.schema['key'].dataType.simpleString()}, number int"

    def emit_line_hashes(batches: Batches) -> Iterator[dict]:
        for batch in split_batches(batches):
            doc_indices, line_numbers, hashes = _hash_lines(
                batch["text"], index.min_length
            )
            yield {
                "key": batch["key"].take(doc_indices),
                "number": line_numbers,
            } | _hashes_to_columns(hashes)

    def find_dropped_lines(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            drop_mask = _should_drop(
                index,
                min_documents,
                _hashes_from_columns(batch),
                batch["key"].field("doc_id"),
            )
            yield {
                "key": batch["key"].filter(drop_mask),
                "number": batch["number"].filter(drop_mask),
            }

    # Range partitioning limits each task to a few shards, while still splitting a shard skewed by a very common line.
    partition_cols = [F.pmod("high", F.lit(index.n_shards)), F.xxhash64("key")]
    line_hashes = stage(
        map_batches(texts, emit_line_hashes, f"{line_schema}, {HASH_COLUMNS}")
    )
    dropped_lines = map_batches(
        line_hashes.repartitionByRange(*partition_cols).sortWithinPartitions(
            partition_cols[0]
        ),
        find_dropped_lines,
        line_schema,
    )
    return dropped_lines.groupBy("key").agg(F.collect_set("number").alias("dropped"))


def _should_drop(
    index: LineIndex, min_documents: int, hashes: np.ndarray, doc_ids: pa.Array
) -> np.ndarray:
    counts, max_doc_ids = index.probe(hashes)
    return (counts >= min_documents) & (
        doc_ids.fill_null(NULL_ID_SENTINEL).to_numpy() < max_doc_ids
    )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, line number and key hash of each line whose key meets ``min_length``."""
    doc_indices, line_numbers, digests = [], [], []
    for doc_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                doc_indices.append(doc_idx)
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
    return (
        np.array(doc_indices, np.int64),
        np.array(line_numbers, np.int32),
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _emit_distinct_hashes(min_length: int, batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches):
        doc_indices, _, hashes = _hash_lines(batch["text"], min_length)
        distinct = np.unique(
            np.column_stack([doc_indices.astype(np.uint64), hashes]), axis=0
        )
        yield {"doc_id": batch["doc_id"].take(distinct[:, 0])} | _hashes_to_columns(
            distinct[:, 1:]
        )


def _build_shard_arrays(lines: pa.Table) -> dict[str, np.ndarray]:
    hashes = _hashes_from_columns(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    return perfect_hash._asdict() | {
        "fingerprints": hashes[slot_order, 1],
        "counts": np.minimum(
            lines["count"].to_numpy()[slot_order], np.iinfo(np.uint32).max
        ).astype(np.uint32),
        "owners": lines["owner"].fill_null(NULL_ID_SENTINEL).to_numpy()[slot_order],
    }


@lru_cache(maxsize=MAX_OPEN_SHARDS)
def _open_shard(file: str) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    arrays = read_arrays(file)
    return PerfectHash(*(arrays[name] for name in PerfectHash._fields)), arrays


def _hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return {"high": hashes[:, 0].view(np.int64), "low": hashes[:, 1].view(np.int64)}


def _hashes_from_columns(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )
