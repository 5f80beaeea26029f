"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents.

1. Emit blocks of each document's parity sketch as join keys (``parity.compute_block_keys``). Similar sets share a key.
2. Deduplicate identical sets. Prune each set's spare keys, most frequent first, to filter out boilerplate.
3. In large groups of near duplicates, sets close to the pivot form a clique and skip comparison with each other.
4. Partition sets that still share a key into cells of bounded size. Two cells that share a key form a tile.
5. Compare the sets of each tile in one task, returning only a spanning forest and each set's link count.
6. Compute connected components over the cliques and forests to get the clusters.

Pairs are never materialized, and only candidate documents are shingled a second time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millwright.functions.columns import (
    null_to_false,
    alias_all,
    null_to_zero,
    present,
    total,
)
from millwright.llm.parity import BAND_MASK, SketchedSets, Threshold, compute_block_keys
from millwright.llm.rows import (
    ROW_KEY_TYPE,
    restore_passthrough_columns,
    row_key,
    prefix_passthrough_columns,
)
from millwright.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from millwright.llm.words import (
    lengths_to_offsets,
    hash_ngrams,
    sorted_distinct,
    split_on_whitespace,
)
from millwright.operators.components import connected_components
from millwright.operators.lookups import join_lookup
from millwright.operators.skew import get_shuffle_partitions
from millwright.operators.staging import Measured, stage, stage_with_metrics

CELL_SHINGLES = 1 << 15
SMALL_CELLS = 16
CELL_GROWTH = 32
# Fixed per-set overhead, measured in shingles. Bounds the number of tiny sets in a cell.
SET_WEIGHT = 32
SAMPLES_PER_PARTITION = 100
SKETCH_COLUMNS = f"key {ROW_KEY_TYPE}, n_shingles long, digest binary, n_spare int, blocks array<long>"
SHINGLE_COLUMNS = f"key {ROW_KEY_TYPE}, anchor long, shingles binary"


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of similar rows) for each row.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with
    A-Z lowercased. A document with fewer words is a single shingle. Rows are linked if their Jaccard similarity is
    at least ``similarity``, and ``component_id`` is the minimum ``doc_id`` in the connected component.

    A text that is null or has no words has an empty set and no links. Duplicate rows link to each other.
    Rows with a null id are included, but ``component_id`` is null only if the component has no other id.
    Empty input returns no rows, and other columns are ignored.
    """
    clustered = _cluster_documents(
        docs, shingle_words, Threshold.of(similarity), cell_shingles
    )
    return clustered.select(
        "key.doc_id",
        "n_shingles",
        F.col("root.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only the row with the minimum id in each cluster found by ``link_near_duplicates``.

    Columns are unchanged, and rows without words are always kept. Ties on id and text are broken arbitrarily.
    """
    linked = _cluster_documents(
        docs, shingle_words, Threshold.of(similarity), CELL_SHINGLES
    ).where(F.col("n_links") > 0)
    key_counts = linked.groupBy(
        "key", (F.col("key") == F.col("root")).alias("leads")
    ).count()
    duplicate_keys = stage_with_metrics(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)),
        repeated=F.count_if("leads"),
    )
    keyed = docs.select(*prefix_passthrough_columns(docs), row_key().alias("key"))
    flagged = join_lookup(keyed, duplicate_keys, ["key"], "left", unique_keys=True)
    deduplicated = flagged.where(F.col("leads").isNull())
    if duplicate_keys.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.where("leads").dropDuplicates(["key"])
        )
    return deduplicated.select(restore_passthrough_columns(deduplicated))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    word_hashes = split_on_whitespace(pc.ascii_lower(texts)).hashes_by_text()
    return [
        sorted_distinct(hash_ngrams(words, range(min(shingle_words, len(words)) or 1)))
        for words in word_hashes
    ]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: Threshold, cell_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and ``root`` (the minimum key in its cluster)."""
    texts = docs.select(row_key().alias("key"), "text")
    sketched = map_batches(
        texts, partial(_compute_sketches, shingle_words, threshold), SKETCH_COLUMNS
    )
    with_node_ids = sketched.withColumn("node", F.monotonically_increasing_id())
    sketches = stage_with_metrics(with_node_ids, postings=total(F.size("blocks")))

    representative = F.min(F.struct("key", "node", "n_shingles", "n_spare")).alias(
        "first"
    )
    digest_counts = (
        sketches.frame.dropna(subset="digest")
        .groupBy("digest")
        .agg(representative, F.count("*").alias("copies"))
    )
    distinct_sets = stage(digest_counts.select("digest", "copies", "first.*"))

    candidates = _find_candidates(_find_shared_blocks(sketches), distinct_sets)
    candidate_texts = join_lookup(
        texts, candidates.select("key", "anchor"), ["key"], unique_keys=True
    )
    shingled = stage(
        map_batches(
            candidate_texts, partial(_compute_shingles, shingle_words), SHINGLE_COLUMNS
        )
    )
    assignments = _assign_cells(
        _with_cliques(candidates, shingled, threshold, cell_shingles), cell_shingles
    )
    tile_lookup = join_lookup(
        assignments.select("key", "cell", "copies"), _build_tiles(assignments), ["cell"]
    )
    tile_edges = _compare(
        join_lookup(shingled, tile_lookup, ["key"], unique_keys=True), threshold
    )
    clique_edges = assignments.where(present("clique")).select(
        "key", "first_key", F.col("all_copies") - F.col("copies")
    )
    forests = stage(tile_edges.union(clique_edges))

    roots = connected_components(forests, "key", "root").withColumnRenamed(
        "node", "key"
    )
    link_counts = (
        forests.groupBy("key")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "key", "left")
    )
    n_links = F.col("copies") - 1 + null_to_zero("n_links")
    clusters = distinct_sets.join(link_counts, "key", "left").select(
        "digest", *alias_all(root=F.coalesce("root", "key"), n_links=n_links)
    )
    members = sketches.frame.select("key", "n_shingles", "digest")
    return join_lookup(
        members, clusters.where(F.col("n_links") > 0), ["digest"], "left"
    ).select(
        "key",
        "n_shingles",
        *alias_all(n_links=null_to_zero("n_links"), root=F.coalesce("root", "key")),
    )


def _find_shared_blocks(sketches: Measured) -> DataFrame:
    """Return the postings of shared blocks, with each block's frequency (``crowd``) and minimum node (``anchor``).

    Sampling detects hot keys that would overload a task; there are fewer of these than partitions. They are known
    to be shared, so they skip the shuffle. ``crowd`` and ``anchor`` affect only performance, never the result.
    """
    postings = sketches.frame.select("node", F.explode("blocks").alias("block"))
    block_aggs = alias_all(crowd=F.count("*"), anchor=F.min("node"))
    sample_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(postings)
    sampled = postings.sample(
        min(1.0, sample_size / max(sketches.metrics["postings"], 1)), seed=0
    )
    hot_blocks = (
        sampled.groupBy("block")
        .agg(*block_aggs)
        .where(F.col("crowd") > SAMPLES_PER_PARTITION)
        .collect()
    )

    is_hot = null_to_false(F.col("block").isin([row.block for row in hot_blocks]))
    # Apply the not-null filters the joins would infer, so both consumers have the same plan and reuse one shuffle.
    non_hot_postings = postings.where(present("node", "block") & ~is_hot).repartition(
        "block"
    )
    block_stats = (
        non_hot_postings.groupBy("block").agg(*block_aggs).where(F.col("crowd") > 1)
    )
    shared_postings = non_hot_postings.join(block_stats.hint("merge"), "block")
    if not hot_blocks:
        return shared_postings
    hot_block_stats = F.broadcast(
        postings.sparkSession.createDataFrame(hot_blocks, block_stats.schema)
    )
    max_frequency = F.lit(sketches.metrics["postings"]).cast("long")
    return shared_postings.unionByName(
        postings.where(is_hot)
        .join(hot_block_stats, "block")
        .withColumn("crowd", max_frequency)
    )


def _find_candidates(shared_postings: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the sets with more than ``n_spare`` shared blocks in a band, keeping their least frequent ``blocks``."""
    frequency_window = Window.partitionBy(
        "node", F.col("block").bitwiseAND(BAND_MASK)
    ).orderBy(F.desc("crowd"), "block")
    ranked = shared_postings.join(distinct_sets, "node").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    pruned_by_set = ranked.where(F.col("rank") > F.col("n_spare")).groupBy(
        "node", "key", "n_shingles", "copies"
    )
    return stage(
        pruned_by_set.agg(
            *alias_all(
                anchor=F.min("anchor"),
                blocks=F.collect_list("block"),
                typicality=F.sum("crowd"),
            )
        )
    )


def _with_cliques(
    candidates: DataFrame, shingled: DataFrame, threshold: Threshold, cell_shingles: int
) -> DataFrame:
    """Add a ``clique`` id for sets within half the maximum distance of their group's pivot, and null otherwise.

    Sets are grouped by anchor, and only groups larger than one cell get a pivot. Groups share a pivot if their
    representatives (the sets with the highest ``typicality``) share a block.
    """
    pivot = F.struct("typicality", "key")
    representative = F.struct("typicality", "key", "blocks")
    anchor_stats = candidates.groupBy("anchor").agg(
        *alias_all(load=_cell_load(cell_shingles), typical=F.max(representative))
    )
    blocks = (
        anchor_stats.where(F.col("load") > 1)
        .select("anchor", "typical.*")
        .withColumn("block", F.explode("blocks"))
    )
    block_pivots = blocks.withColumn(
        "pivot", F.max(pivot).over(Window.partitionBy("block"))
    )
    anchor_pivots = stage_with_metrics(
        block_pivots.groupBy("anchor").agg(F.max("pivot")["key"].alias("key")),
        n=F.count("*"),
    )
    if not anchor_pivots.metrics["n"]:
        return candidates.withColumn("clique", F.lit(None).cast("long"))

    anchors_by_pivot = anchor_pivots.frame.groupBy("key").agg(
        F.collect_list("anchor").alias("anchors")
    )
    pivots = join_lookup(shingled, anchors_by_pivot, ["key"], unique_keys=True).select(
        *alias_all(
            anchor=F.explode("anchors"),
            clique=F.array_min("anchors"),
            pivot=F.col("shingles"),
        )
    )
    paired = join_lookup(shingled, pivots.distinct(), ["anchor"])
    compared = with_computed_columns(
        paired,
        partial(_compare_to_pivots, threshold.halfway()),
        "close boolean",
        "shingles",
        "pivot",
    )
    members = compared.where("close").select("key", "clique").distinct()
    return join_lookup(candidates, members, ["key"], "left", unique_keys=True)


def _assign_cells(candidates: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each set a ``cell`` by clique, falling back to anchor, and salt oversized groups across several cells.

    A set is replicated to every tile of its cell, so beyond ``SMALL_CELLS`` cells the cell size also grows, by up to
    a factor of ``CELL_GROWTH``. Clique members also get the clique's ``first_key`` and row count (``all_copies``).
    """
    grouped = candidates.withColumn("group", F.coalesce(-1 - F.col("clique"), "anchor"))
    load = _cell_load(cell_shingles)
    n_cells = F.ceil(
        F.greatest(F.least(load, F.sqrt(SMALL_CELLS * load)), load / CELL_GROWTH)
    )
    group_stats = grouped.groupBy("group").agg(
        *alias_all(parts=n_cells, first_key=F.min("key"), all_copies=F.sum("copies"))
    )
    with_stats = join_lookup(
        grouped,
        group_stats.where((F.col("parts") > 1) | (F.col("group") < 0)),
        ["group"],
        "left",
    )
    return with_stats.withColumn(
        "cell", F.xxhash64("group", F.pmod(F.xxhash64("node"), F.col("parts")))
    )


def _cell_load(cell_shingles: int) -> Column:
    """Return an aggregate expression for the number of cells the sets would fill."""
    return F.sum(F.col("n_shingles") + SET_WEIGHT) / cell_shingles


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """For each ``cell``, list the cells it shares a block with (``others``), including itself if two of its sets do.

    All cells of a clique count as a single ``holder`` of a block, so they are never paired with each other.
    """
    holder = F.coalesce("clique", "cell").alias("holder")
    postings = assignments.select(
        holder, "cell", "clique", F.explode("blocks").alias("block")
    )
    holder_aggs = alias_all(
        cells=F.sort_array(F.collect_set("cell")),
        unsettled=F.count_if(F.col("clique").isNull()),
    )
    holders = postings.groupBy("block", "holder").agg(*holder_aggs)
    other_holders = holders.select(
        "block", F.col("holder").alias("other"), F.col("cells").alias("other_cells")
    )
    holder_pairs = holders.join(other_holders, "block").where(
        (F.col("holder") != F.col("other")) | (F.col("unsettled") > 1)
    )
    by_cell = (
        holder_pairs.select("cells", "other_cells")
        .distinct()
        .withColumn("cell", F.explode("cells"))
        .groupBy("cell")
    )
    return by_cell.agg(
        F.array_distinct(F.flatten(F.collect_set("other_cells"))).alias("others")
    )


def _compare(shingled: DataFrame, threshold: Threshold) -> DataFrame:
    replicated = shingled.withColumn("other", F.explode("others")).drop(
        "others", "anchor"
    )
    tiled = replicated.withColumns(
        {"left": F.least("cell", "other"), "right": F.greatest("cell", "other")}
    )
    output_schema = f"key {ROW_KEY_TYPE}, root {ROW_KEY_TYPE}, n_links long"
    return tiled.groupBy("left", "right").applyInArrow(
        lambda tile: _link_tile(threshold, tile), output_schema
    )


def _link_tile(threshold: Threshold, tile: pa.Table) -> pa.Table:
    """Compare sets within one cell or across two. Return each linked set's link count and its component's minimum key."""
    tile = _deduplicate_by_key(tile)
    cells = tile["cell"].to_numpy()
    copies = tile["copies"].to_numpy()
    tokens = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    sizes = (
        pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64)
        // tokens.itemsize
    )
    sets = SketchedSets(tokens, sizes, threshold)
    is_self_join = tile["left"][0] == tile["right"][0]
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for i in range(1, len(tile)):
        matches = sets.similar(
            i, np.flatnonzero(is_self_join | (cells[:i] != cells[i]))
        )
        if len(matches):
            n_links[i] += copies[matches].sum()
            n_links[matches] += copies[i]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[matches]] = merge_mask[i] = True
            roots[merge_mask[roots]] = roots[matches].min()
    linked = np.flatnonzero(n_links)
    keys = tile["key"]
    return pa.table(
        {
            "key": keys.take(linked),
            "root": keys.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def _compare_to_pivots(
    threshold: Threshold, shingles: pa.Array, pivots: pa.Array
) -> dict:
    sets = (
        (np.frombuffer(value.as_buffer(), np.uint64) for value in column)
        for column in (shingles, pivots)
    )
    return {"close": list(map(threshold.holds, *sets))}


def _compute_sketches(
    shingle_words: int, threshold: Threshold, batches: Batches
) -> Iterator[dict]:
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], shingle_words)
        blocks = [
            (
                compute_block_keys(tokens, threshold)
                if len(tokens)
                else np.zeros(0, np.int64)
            )
            for tokens in sets
        ]
        offsets = lengths_to_offsets(list(map(len, blocks))).astype(np.int32)
        yield {
            "key": batch["key"],
            "n_shingles": list(map(len, sets)),
            "digest": [
                xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
            ],
            "n_spare": [
                threshold.spare_keys(threshold.least_partner(len(tokens)))
                for tokens in sets
            ],
            "blocks": pa.ListArray.from_arrays(offsets, np.concatenate(blocks)),
        }


def _compute_shingles(shingle_words: int, batches: Batches) -> Iterator[dict]:
    """Compute serialized shingle sets, deduplicating each batch first so that few duplicate rows reach a tile."""
    for batch in split_batches(map(_deduplicate_by_key, batches)):
        shingles = [
            tokens.tobytes()
            for tokens in compute_shingle_sets(batch["text"], shingle_words)
        ]
        yield {"key": batch["key"], "anchor": batch["anchor"], "shingles": shingles}


def _deduplicate_by_key(rows: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
    """Return the first row for each ``key``, sorted by key."""
    keys = pa.Table.from_struct_array(rows["key"])
    indices_by_key = keys.append_column("place", [np.arange(len(rows))]).group_by(
        keys.column_names, use_threads=False
    )
    first_indices = indices_by_key.aggregate([("place", "min")]).sort_by(
        [(name, "ascending") for name in keys.column_names]
    )
    return rows.take(first_indices["place_min"].to_numpy())
