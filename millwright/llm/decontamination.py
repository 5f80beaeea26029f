"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

Texts are compared as lowercase words without punctuation. The match targets are the full items plus overlapping
excerpts, so that a leak with a line removed is still detected. Each target is covered by windows of about its
own size, and tasks store the windows' hashes (``cgk.compute_lsh_keys``) in index blocks of bounded size. Each
document's windows are then looked up in the memory-mapped blocks, and every hit is verified by exact edit distance.
A prefilter skips embedding windows that share too few n-grams with the items to match, at no cost to recall. The
documents are not shuffled, and the benchmark is not broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.cgk import find_closest_passage, compute_lsh_keys, repetitions_for
from millwright.llm.files import unique_attempt_name, read_arrays, write_arrays
from millwright.llm.rows import (
    id_as_long,
    restore_passthrough_columns,
    prefix_passthrough_columns,
)
from millwright.llm.tasks import ship_package, with_computed_columns
from millwright.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    hash_ngrams,
    split_normalized_words,
    concat_ranges,
    sorted_distinct,
)
from millwright.operators.staging import stage_with_metrics
from millwright.sources.folders import Folder, scratch_path

WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64)
FILTER_NGRAM_SIZES = (2, 3)
BLOCK_BYTES = 2 * 1024 * 1024
MAX_OPEN_BLOCKS = 2
WALKS_PER_BATCH = 1 << 16
MATCH_COLUMNS = (
    "matches array<struct<item_id: long, n_words: int, distance: int, end_word: long>>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds. ``edits`` is the maximum edit distance as a fraction of the target's word count.

    Exact matches are always found. Matches at the maximum edit distance are found with probability ``recall``.
    Items under ``min_words`` are too common to indicate a leak. Without ``excerpt_words``, only full items match.
    """

    edits: float = 0.2
    recall: float = 0.95
    min_words: int = 5
    excerpt_words: int | None = 16

    def edits_in(self, n_words: int) -> int:
        return math.floor(self.edits * n_words + 1e-9)

    def targets(self, n_words: int) -> list[tuple[int, int]]:
        """Return the (offset, length) of each span of an item that counts as a leak."""
        if n_words < max(self.min_words, 1):
            return []
        size = min(self.excerpt_words or n_words, n_words)
        offsets = [*range(0, n_words - size, max(size // 2, 1)), n_words - size]
        return sorted({(0, n_words), *((offset, size) for offset in offsets)})

    def windows(self, n_words: int) -> list[tuple[int, int, int]]:
        """Return the (offset, width, edits) of the windows that cover a target from both ends.

        A long target is first split into equal parts, at least one of which has no more than its share of the edits.
        """
        n_parts = -(-n_words // WINDOW_WIDTHS[-1])
        width = max(
            candidate for candidate in WINDOW_WIDTHS if candidate <= n_words // n_parts
        )
        bounds = [part * n_words // n_parts for part in range(n_parts + 1)]
        offsets = {*bounds[:-1], *(bound - width for bound in bounds[1:])}
        return [
            (offset, width, self.edits_in(n_words) // n_parts)
            for offset in sorted(offsets)
        ]


@dataclass(frozen=True)
class BenchmarkIndex:
    tolerance: MatchTolerance
    files: tuple[str, ...]


def build_benchmark_index(
    items: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> BenchmarkIndex:
    """Build an LSH index over the ``text`` of every ``item_id``.

    Null texts and those under ``min_words`` never match. Items are deduplicated by text, keeping the smallest id.
    """
    spark = items.sparkSession
    ship_package(spark)
    index_uri = Folder(spark, scratch_path(spark, "benchmark-index")).uri
    texts = items.select(id_as_long("item_id"), "text").dropna(subset="text")
    deduplicated = stage_with_metrics(
        texts.groupBy("text").agg(F.min("item_id").alias("item_id"))
    )
    block_id = F.pmod(F.xxhash64("text"), F.lit(deduplicated.size // block_bytes + 1))

    def write_block(rows: pa.Table) -> pa.Table:
        file = f"{index_uri}/{unique_attempt_name('block')}.arrow"
        write_arrays(file, _Block.build(rows, tolerance)._asdict())
        return pa.table({"file": [file]})

    files_df = (
        deduplicated.frame.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(write_block, "file string")
    )
    return BenchmarkIndex(tolerance, tuple(row.file for row in files_df.collect()))


def with_matches(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add or replace ``matches``: the benchmark items found anywhere in ``text``, sorted by id.

    Each match has the ``item_id`` and, for the longest matched target, its ``n_words``, the edit ``distance`` and
    the position of the passage's last word. Ties go to the earliest passage. All rows are kept and no other
    column is read. A null or empty text, or an empty benchmark, produces no matches.
    """
    return with_computed_columns(
        docs, partial(_find_matches, index), MATCH_COLUMNS, "text"
    )


def drop_contaminated(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the rows that match no benchmark item, with all columns unchanged."""
    df = docs.select(*prefix_passthrough_columns(docs), "text")
    return (
        with_matches(df, index)
        .where(F.size("matches") == 0)
        .select(restore_passthrough_columns(df))
    )


class _Block(NamedTuple):
    """One index shard as flat arrays: its items' words, targets, target windows and sorted LSH keys."""

    item_ids: np.ndarray
    item_has_id: np.ndarray
    words: np.ndarray
    target_items: np.ndarray
    target_firsts: np.ndarray
    target_lengths: np.ndarray
    window_targets: np.ndarray
    window_offsets: np.ndarray
    widths: np.ndarray
    most_edits: np.ndarray
    repetitions: np.ndarray
    keys: np.ndarray
    key_windows: np.ndarray
    key_marks: np.ndarray
    gram_marks: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, tolerance: MatchTolerance) -> "_Block":
        tokenized = split_normalized_words(items["text"].combine_chunks())
        targets = [
            (item, start + offset, length)
            for item, (start, end) in enumerate(pairwise(tokenized.bounds.tolist()))
            for offset, length in tolerance.targets(end - start)
        ]
        window_specs = [
            (i, *window)
            for i, target in enumerate(targets)
            for window in tolerance.windows(target[2])
        ]
        item, start, length = np.array(targets, np.int64).reshape(-1, 3).T
        target, offset, width, edits = np.array(window_specs, np.int64).reshape(-1, 4).T

        words = tokenized.hashes()
        width_params = []
        keys = [np.zeros(0, np.uint64)]
        windows = [np.zeros(0, np.int32)]
        for group_width in np.unique(width).tolist():
            window_ids = np.flatnonzero(width == group_width).astype(np.int32)
            max_edits = int(edits[window_ids].max())
            repetitions = repetitions_for(group_width, max_edits, tolerance.recall)
            width_params.append((group_width, max_edits, repetitions))
            for batch in _batch_windows(window_ids, repetitions):
                keys.append(
                    compute_lsh_keys(
                        words,
                        start[target[batch]] + offset[batch],
                        group_width,
                        repetitions,
                    ).ravel()
                )
                windows.append(np.tile(batch, repetitions))
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        ngrams = np.concatenate(
            [hash_ngrams(words, range(size)) for size in FILTER_NGRAM_SIZES]
        )
        ids = items["item_id"].fill_null(0).to_numpy()
        has_id = items["item_id"].is_valid().to_numpy().astype(np.uint8)
        by_width = np.array(width_params, np.int64).reshape(-1, 3).T
        lookup = (
            keys[order],
            np.concatenate(windows)[order],
            _build_hash_filter(keys),
            _build_hash_filter(ngrams),
        )
        return cls(
            ids, has_id, words, item, start, length, target, offset, *by_width, *lookup
        )

    def hits(
        self, words: np.ndarray, ngrams: dict[int, np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield LSH collisions as window start offsets in ``words`` (first row) and target window ids (second row)."""
        prefix_sums = {
            size: lengths_to_offsets(
                _might_contain(self.gram_marks, ngrams[size])
            ).astype(np.int16)
            for size in ngrams
        }
        for width, edits, repetitions in np.column_stack(
            [self.widths, self.most_edits, self.repetitions]
        ).tolist():
            # Count filter: a single edit changes at most n of a window's n-grams.
            is_candidate = np.ones(len(words) - WINDOW_WIDTHS[-1], bool)
            for size, prefix_sum in prefix_sums.items():
                ngram_count = max(width - size + 1, 0)
                n_shared = (
                    prefix_sum[ngram_count : ngram_count + len(is_candidate)]
                    - prefix_sum[: len(is_candidate)]
                )
                is_candidate &= n_shared >= ngram_count - size * edits
            for starts in _batch_windows(np.flatnonzero(is_candidate), repetitions):
                keys = compute_lsh_keys(words, starts, width, repetitions).ravel()
                probes = np.flatnonzero(_might_contain(self.key_marks, keys))
                low, high = (
                    self.keys.searchsorted(keys[probes], side)
                    for side in ("left", "right")
                )
                window_ids = self.key_windows[concat_ranges(low, high - low)]
                pairs = (
                    np.repeat(starts[probes % len(starts)], high - low)
                    * len(self.window_targets)
                    + window_ids
                )
                yield np.array(
                    np.divmod(sorted_distinct(pairs), len(self.window_targets))
                )

    def target_words(self, target: int) -> list[int]:
        return self.words[self.target_firsts[target] :][
            : self.target_lengths[target]
        ].tolist()

    def item_id(self, target: int) -> int | None:
        item = self.target_items[target]
        return int(self.item_ids[item]) if self.item_has_id[item] else None


def _find_matches(index: BenchmarkIndex, texts: pa.Array) -> dict:
    tokenized = split_normalized_words(texts)
    # Zero-pad each text so that its trailing windows do not overlap the next text.
    words = np.insert(
        tokenized.hashes(), np.repeat(tokenized.bounds[1:], WINDOW_WIDTHS[-1]), 0
    )
    starts = tokenized.bounds[:-1] + np.arange(len(texts)) * WINDOW_WIDTHS[-1]
    ends = starts + np.diff(tokenized.bounds)
    ngrams = {size: hash_ngrams(words, range(size)) for size in FILTER_NGRAM_SIZES}

    best_matches = [{} for _ in starts]
    for block in map(_open_block, index.files):
        for doc, target, min_start, max_start in _find_candidate_passages(
            block, words, ngrams, starts, ends
        ):
            pattern = block.target_words(target)
            item_id = block.item_id(target)
            max_edits = index.tolerance.edits_in(len(pattern))
            start = max(min_start - max_edits, starts[doc])
            end = min(max_start + len(pattern) + max_edits, ends[doc])
            distance, end_offset = find_closest_passage(
                pattern, words[start:end].tolist()
            )
            if distance <= max_edits:
                matched = -len(pattern), distance, int(start + end_offset - starts[doc])
                best_matches[doc][item_id] = min(
                    matched, best_matches[doc].get(item_id, matched)
                )
    return {
        "matches": [
            sorted(map(_to_match_tuple, matched.items()), key=_match_sort_key)
            for matched in best_matches
        ]
    }


def _find_candidate_passages(
    block: _Block,
    words: np.ndarray,
    ngrams: dict,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
) -> list[list[int]]:
    """Merge nearby hits into candidates of the form [document, target, earliest start, latest start]."""
    hit_starts, windows = np.concatenate(
        [np.zeros((2, 0), np.int64), *block.hits(words, ngrams)], axis=1
    )
    docs = doc_starts.searchsorted(hit_starts, side="right") - 1
    hits = np.array(
        [
            docs,
            block.window_targets[windows],
            hit_starts - block.window_offsets[windows],
        ]
    )
    hits = hits[:, hit_starts < doc_ends[docs]]
    if not hits.size:
        return []
    docs, targets, positions = hits[:, np.lexsort(hits[::-1])]
    breaks = np.flatnonzero(
        (np.diff(docs) != 0)
        | (np.diff(targets) != 0)
        | (np.diff(positions) > WINDOW_WIDTHS[-1])
    )
    first = np.append(0, breaks + 1)
    last = np.append(breaks, len(docs) - 1)
    return np.column_stack(
        [docs[first], targets[first], positions[first], positions[last]]
    ).tolist()


def _to_match_tuple(entry: tuple) -> tuple:
    item_id, (neg_n_words, distance, end_word) = entry
    return item_id, -neg_n_words, distance, end_word


def _match_sort_key(match: tuple) -> tuple:
    return match[0] is None, match[0]


def _batch_windows(windows: np.ndarray, repetitions: int) -> Iterator[np.ndarray]:
    batch_size = max(WALKS_PER_BATCH // repetitions, 1)
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    """Build a single-hash Bloom filter over ``hashes`` with a false positive rate of at most 25%."""
    hash_filter = np.zeros(1 << max((4 * len(hashes)).bit_length(), 20), np.uint8)
    hash_filter[_hash_filter_indices(hash_filter, hashes)] = 1
    return hash_filter


def _might_contain(hash_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hash_filter.take(_hash_filter_indices(hash_filter, hashes))


def _hash_filter_indices(hash_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> (65 - len(hash_filter).bit_length())).view(
        np.int64
    )


@lru_cache(maxsize=MAX_OPEN_BLOCKS)
def _open_block(file: str) -> _Block:
    return _Block(**read_arrays(file))
