"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package."""

from millwright.llm.queries import (
    benchmark_contamination,
    document_languages,
    line_dedup_digests,
    near_duplicate_groups,
    packed_pieces,
    page_main_texts,
    quality_verdicts,
    shard_assignments,
    token_file_checksums,
    toxicity_scores,
)

__all__ = [
    "benchmark_contamination",
    "document_languages",
    "line_dedup_digests",
    "near_duplicate_groups",
    "packed_pieces",
    "page_main_texts",
    "quality_verdicts",
    "shard_assignments",
    "token_file_checksums",
    "toxicity_scores",
]
