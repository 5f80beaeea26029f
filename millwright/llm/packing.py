"""Pack tokenized documents into training sequences of near-equal length."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.differencing import Piece, pack_windows
from millwright.llm.rows import id_as_long, text_or_empty
from millwright.llm.tasks import CHUNK_BYTES, Batches, split_batches, map_batches
from millwright.llm.tokenizer import worker_encoder
from millwright.llm.words import concat_ranges
from millwright.operators.skew import get_shuffle_partitions

TOKEN_ID_BYTES = 4
CHUNK_COLUMNS = "doc_id long, start long, length long, doc_tokens long, ids binary"
PIECE_FIELDS = "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
SEQUENCE_COLUMNS = (
    f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{PIECE_FIELDS}>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding: float = 0.015,
    pool_size: int = 1024,
) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` (little-endian 32-bit integers) and document ``pieces``.

    Each text is tokenized in full, terminated with ``end_id`` and split into chunks of at most ``capacity`` tokens.
    A single shuffle partitions and sorts the chunks by hash, which mixes sources and spreads out long documents.
    Each batch of ``pool_size`` chunks is then packed by ``pack_windows``; see that function for ``max_padding``.
    A sequence is padded to ``capacity`` unless its ``n_tokens`` is a power of two. Sequence ids are unique but not
    consecutive. For a given number of shuffle partitions, the result is independent of input order and partitioning.

    A null or empty text produces only ``end_id``. Rows with null or duplicate ids are each packed in full, empty
    input returns no sequences, and other columns are ignored.
    """
    n_partitions = get_shuffle_partitions(docs)
    texts = docs.select(id_as_long(), text_or_empty())
    chunks = map_batches(
        texts, partial(_tokenize_and_chunk, tokenizer, end_id, capacity), CHUNK_COLUMNS
    )
    hashed = chunks.withColumn("mix", F.xxhash64("doc_id", "start", "ids"))
    shuffled = (
        hashed.repartition(n_partitions, "mix").sortWithinPartitions("mix").drop("mix")
    )
    return map_batches(
        shuffled,
        partial(
            _pack_partition, n_partitions, capacity, pad_id, max_padding, pool_size
        ),
        SEQUENCE_COLUMNS,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``ids`` and position in the document (``start``) and sequence (``offset``)."""

    def with_ids(piece: Column) -> Column:
        start_byte = (piece["offset"] * TOKEN_ID_BYTES + 1).cast("int")
        n_bytes = (piece["length"] * TOKEN_ID_BYTES).cast("int")
        return piece.withField("ids", F.col("ids").substr(start_byte, n_bytes))

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def _tokenize_and_chunk(
    tokenizer: str, end_id: int, capacity: int, batches: Batches
) -> Iterator[dict]:
    for batch in split_batches(batches, 2 * CHUNK_BYTES):
        ids, doc_offsets = worker_encoder(tokenizer).encode(batch["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        n_chunks = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
        chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
        buffers = [
            None,
            pa.py_buffer((chunk_offsets * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }


def _pack_partition(
    lanes: int,
    capacity: int,
    pad_id: int,
    max_padding: float,
    pool_size: int,
    batches: Batches,
) -> Iterator[dict]:
    sequence_ids = count(TaskContext.get().partitionId(), lanes)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    while pool := list(islice(chunks, pool_size)):
        pool.sort(key=lambda chunk: chunk["length"] == capacity)
        partial_lengths = [
            chunk["length"] for chunk in pool if chunk["length"] < capacity
        ]
        windows = pack_windows(partial_lengths, capacity, max_padding)
        windows += [
            [Piece(chunk_idx, 0, capacity)]
            for chunk_idx in range(len(partial_lengths), len(pool))
        ]
        n_tokens, ids, pieces = zip(
            *(_build_sequence(window, pool, capacity, pad_id) for window in windows),
            strict=True,
        )
        yield {
            "sequence_id": list(islice(sequence_ids, len(ids))),
            "n_tokens": n_tokens,
            "ids": ids,
            "pieces": pieces,
        }


def _build_sequence(
    window: list[Piece], pool: list[dict], capacity: int, pad_id: int
) -> tuple[int, bytes, list[tuple]]:
    ids = np.full(capacity, pad_id, "<u4")
    pieces = []
    offset = 0
    for chunk_idx, start, length in window:
        chunk = pool[chunk_idx]
        chunk_token_ids = np.frombuffer(
            chunk["ids"], f"<u{len(chunk['ids']) // chunk['length']}"
        )
        ids[offset : offset + length] = chunk_token_ids[start : start + length]
        pieces.append(
            (
                chunk["doc_id"],
                chunk["start"] + start,
                length,
                chunk["doc_tokens"],
                offset,
            )
        )
        offset += length
    return (
        offset,
        ids[: offset if offset.bit_count() == 1 else capacity].tobytes(),
        pieces,
    )
