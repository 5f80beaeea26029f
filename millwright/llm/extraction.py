"""Main text extraction from web pages, using a per-host vote to locate the article container.

A container is identified by its path of tags and classes from the root, with numbers normalized so that pages
sharing a template have the same paths. A long comment or a short article can skew the scores on a single page,
but rarely the consensus across its host.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millwright.functions.columns import alias_all, present
from millwright.llm.html_blocks import (
    Element,
    iter_containers,
    parse_html,
    iter_leaf_blocks,
    extract_text,
)
from millwright.llm.rows import restore_passthrough_columns, prefix_passthrough_columns
from millwright.llm.tasks import (
    Batches,
    split_batches,
    map_batches,
    with_computed_columns,
)
from millwright.operators.lookups import join_lookup, with_group_aggregates
from millwright.operators.staging import Measured, stage_with_metrics

MIN_VOTE = 0.1
MIN_SUPPORT = 0.5
MIN_RATIO_TO_TOP_PATH = 0.1
MAX_PATHS_PER_LOOKUP = 32
# A path is part of the template if most of its texts appear on at least this many distinct pages. Template text
# is still kept when it makes up nearly all of an article.
MIN_TEMPLATE_REPEATS = 3
MAX_TEMPLATE_RATIO = 0.8
GENERIC_PATH_SEGMENTS = ("div", "td")
VOTE_COLUMNS = "host string, path string, content long, page long, vote double"
PAGE_PATH_COLUMNS = "guide string, host string, path string"


def select_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each host's winning article paths (``wins`` is true) and template text paths (``wins`` is false).

    Each page votes for its best non-overlapping containers, weighted by score. Votes are deduplicated by path and
    content, so neither a site-wide notice nor duplicate pages can dominate a host. The top path by ``votes`` and
    then ``pages`` wins. To support hosts with several templates, so does any path that averages at least half a
    vote per page it appears on and has at least a tenth of the top path's votes.
    """
    votes_df = map_batches(
        pages.select(_extract_host(), "html").dropna(), _emit_votes, VOTE_COLUMNS
    )
    votes = F.col("votes")
    is_template = F.col("fixed")
    path_stats = (
        votes_df.groupBy("host", "path", "content")
        .agg(F.max("vote").alias("vote"), F.count_distinct("page").alias("pages"))
        .groupBy("host", "path")
        .agg(
            F.sum(F.col("vote").cast("decimal(7, 6)")).alias("votes"),
            F.sum("pages").alias("pages"),
            (
                2 * F.count_if(F.col("pages") >= MIN_TEMPLATE_REPEATS) > F.count("*")
            ).alias("fixed"),
        )
    )
    candidates = with_group_aggregates(
        path_stats.where((votes > 0) | is_template),
        ["host"],
        leader=F.min(_path_sort_key()),
        most=F.max(votes),
    )
    min_votes = F.greatest(
        MIN_SUPPORT * F.col("pages"), MIN_RATIO_TO_TOP_PATH * F.col("most")
    )
    is_winner = (votes > 0) & (
        (F.col("path") == F.col("leader.path")) | (votes >= min_votes)
    )
    return candidates.where(is_winner | is_template).select(
        "host", "path", "votes", "pages", is_winner.alias("wins")
    )


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    paths_per_guide: int = MAX_PATHS_PER_LOOKUP,
) -> DataFrame:
    """Add or replace each page's main ``text``, its source ``path`` and the ``by_consensus`` flag.

    Text is extracted from the host's highest-ranked winning path on the page, excluding template text. If there is
    none, or ``url`` is null or has no host, the page's own best container is used, with ties going to the innermost
    and then the first. The text is empty if ``html`` is null, empty, or only boilerplate and template text. Empty
    input gives empty output. All rows, including duplicates, are kept with their other columns.

    A host's pages share one lookup row that lists its paths. For hosts with more than ``paths_per_guide`` paths, each
    page gets its own lookup row with only the paths it contains, which gives the same result. The pages are not
    shuffled as long as the lookup table's measured size is small enough to broadcast.
    """
    df = pages.select(
        *prefix_passthrough_columns(pages.drop("text", "path", "by_consensus")),
        _extract_host(),
        "html",
    )
    paths = select_consensus_paths(pages) if paths is None else paths
    oversized_hosts = stage_with_metrics(
        paths.groupBy("host").count().where(F.col("count") > paths_per_guide)
    )
    df, paths = (frame.withColumn("guide", F.col("host")) for frame in (df, paths))
    if oversized_hosts.size:
        df, paths = _build_page_lookups(df, paths, oversized_hosts)
    lookup_df = paths.groupBy("guide").agg(
        F.sort_array(F.collect_set(F.when(F.col("wins"), _path_sort_key())))[
            "path"
        ].alias("paths"),
        F.collect_set(F.when(~F.col("wins"), F.col("path"))).alias("fixed_paths"),
    )
    joined_df = join_lookup(df, lookup_df, ["guide"], "left")
    schema = "text string, path string, by_consensus boolean"
    extracted_df = with_computed_columns(
        joined_df, _extract_batch, schema, "html", "paths", "fixed_paths"
    )
    return extracted_df.select(
        *restore_passthrough_columns(extracted_df), "text", "path", "by_consensus"
    )


def _build_page_lookups(
    df: DataFrame, paths: DataFrame, oversized_hosts: Measured
) -> tuple[DataFrame, DataFrame]:
    """Give each page of an oversized host its own join key (``guide``), mapped to the host paths on that page."""
    df, paths = (
        join_lookup(frame, oversized_hosts, ["host"], "left") for frame in (df, paths)
    )
    is_oversized = present("count")
    df = df.withColumn(
        "guide", F.concat_ws("/", "host", F.when(is_oversized, F.sha2("html", 256)))
    )
    page_paths = map_batches(
        df.where(is_oversized).select("guide", "host", "html").dropna(),
        _list_page_paths,
        PAGE_PATH_COLUMNS,
    )
    matched_paths = join_lookup(
        page_paths,
        paths.where(is_oversized).drop("guide"),
        ["host", "path"],
        costly_rows=True,
    )
    return df, paths.where(~is_oversized).unionByName(matched_paths)


def _path_sort_key() -> Column:
    """Return a sort key that orders paths by votes descending, pages descending, then path."""
    return F.struct(
        *alias_all(fewer_votes=-F.col("votes"), fewer_pages=-F.col("pages")), "path"
    )


def _extract_host() -> Column:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(host, F.lit("")).alias("host")


def _emit_votes(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, column="html"):
        pages = zip(batch["host"].to_pylist(), _decode_html(batch["html"]), strict=True)
        if votes := [
            (host, *vote) for host, html in pages for vote in _compute_page_votes(html)
        ]:
            yield dict(
                zip(
                    ("host", "path", "content", "page", "vote"),
                    zip(*votes, strict=True),
                    strict=True,
                )
            )


def _compute_page_votes(html: str) -> Iterator[tuple[str, int, int, float]]:
    """Yield votes for a page's best containers and zero votes for their leaf blocks.

    The page is identified by a hash of those containers' content.
    """

    def hash_content(element: Element) -> int:
        return xxh3_64_intdigest(extract_text([element]).encode()) >> 1

    votes = [
        (node, hash_content(node), vote)
        for node, vote in _select_disjoint_containers(
            list(iter_containers(parse_html(html)))
        )
    ]
    page_hash = (
        xxh3_64_intdigest(str([text_hash for _, text_hash, _ in votes]).encode()) >> 1
    )
    for container, text_hash, vote in votes:
        yield _path(container), text_hash, page_hash, vote
        yield from {
            (_path(leaf), hash_content(leaf), page_hash, 0.0)
            for leaf in iter_leaf_blocks(container)
            if leaf.plain_chars
        }


def _select_disjoint_containers(
    containers: list[tuple[Element, int]],
) -> Iterator[tuple[Element, float]]:
    """Greedily yield the best non-overlapping containers, each with its score relative to the top score."""
    subtree_ends = [len(containers)] * len(containers)
    stack = []
    for i, (_, depth) in enumerate(containers):
        while len(stack) > depth:
            subtree_ends[stack.pop()] = i
        stack.append(i)

    ranked = sorted(
        range(len(containers)),
        key=lambda i: (-containers[i][0].score, -containers[i][1]),
    )
    top_score = containers[ranked[0]][0].score
    covered = bytearray(len(containers))
    for i in ranked:
        element = containers[i][0]
        if element.score <= MIN_VOTE * top_score:
            return
        if covered.find(1, i, subtree_ends[i]) < 0:
            covered[i : subtree_ends[i]] = b"\1" * (subtree_ends[i] - i)
            yield element, element.score / top_score


def _list_page_paths(batches: Batches) -> Iterator[dict]:
    def collect_paths(root: Element) -> set[str]:
        return {_path(element) for element, _ in iter_containers(root)} | set(
            map(_path, iter_leaf_blocks(root))
        )

    for batch in split_batches(batches, column="html"):
        paths = pa.array(
            [collect_paths(parse_html(html)) for html in _decode_html(batch["html"])],
            pa.list_(pa.string()),
        )
        row_indices = paths.value_parent_indices()
        yield {
            "guide": batch["guide"].take(row_indices),
            "host": batch["host"].take(row_indices),
            "path": paths.values,
        }


def _extract_batch(htmls: pa.Array, winners: pa.Array, fixed: pa.Array) -> dict:
    pages = zip(
        _decode_html(htmls), winners.to_pylist(), fixed.to_pylist(), strict=True
    )
    rows = [
        _extract_page(html, paths or [], set(template_paths or []))
        for html, paths, template_paths in pages
    ]
    return dict(
        zip(("text", "path", "by_consensus"), zip(*rows, strict=True), strict=True)
    )


def _extract_page(
    html: str, winners: list[str], fixed: set[str]
) -> tuple[str, str, bool]:
    containers = list(iter_containers(parse_html(html)))
    best_container, _ = max(containers, key=lambda pair: (pair[0].score, pair[1]))
    path = _choose_path(containers, best_container, winners)
    selected = [] if path in fixed else _find_containers_at_path(containers, path)
    for container in selected:
        for leaf in iter_leaf_blocks(container):
            leaf.furniture = (
                _path(leaf) in fixed
                and leaf.plain_chars <= MAX_TEMPLATE_RATIO * container.plain_chars
            )
    return extract_text(selected), path, path in winners or path in fixed


def _choose_path(
    containers: list[tuple[Element, int]], best_container: Element, winners: list[str]
) -> str:
    """Return the first winning path on the page, falling back to the path of ``best_container``.

    The fallback also applies if the winner belongs to another template and is only a wrapper or nearly empty here.
    """
    fallback_path = _path(best_container)
    for winner in winners:
        if matches := _find_containers_at_path(containers, winner):
            is_wrapper = fallback_path in winners and fallback_path.startswith(
                f"{winner}/"
            )
            is_spurious = (
                matches[0].path[-1] in GENERIC_PATH_SEGMENTS
                and matches[0].score <= MIN_VOTE * best_container.score
            )
            return fallback_path if is_wrapper or is_spurious else winner
    return fallback_path


def _find_containers_at_path(
    containers: list[tuple[Element, int]], path: str
) -> list[Element]:
    """Return the outermost containers at ``path``.

    Generic layout containers share a path only by coincidence, so only the highest-scoring one is returned.
    """
    matches, match_depth = [], len(containers)
    for element, depth in containers:
        if depth <= match_depth:
            match_depth = len(containers)
            if _path(element) == path:
                match_depth = depth
                matches.append(element)
    if matches and matches[0].path[-1] in GENERIC_PATH_SEGMENTS:
        return [max(matches, key=lambda element: element.score)]
    return matches


def _path(element: Element) -> str:
    return "/".join(element.path)


def _decode_html(htmls: pa.Array) -> Iterator[str]:
    return (
        html.decode(errors="replace")
        for html in htmls.fill_null("").cast(pa.binary()).to_pylist()
    )
