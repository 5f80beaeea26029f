"""DuckDB reference SQL that specifies each query's result. Tests check that the two implementations match.

Each statement is a ``.sql`` file next to its query's code. It may select from the stored feeds and
reference other SQL files as if they were views.
"""

import re
from functools import cache
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(FROM|JOIN)\s+(\w+)")


def has_sql(name: str) -> bool:
    return name in _files()


def resolve_sql(name: str) -> str:
    """Return the named statement with referenced SQL files recursively inlined as subqueries."""

    def inline_reference(match: re.Match) -> str:
        keyword, source = match.groups()
        return f"{keyword} (\n{resolve_sql(source)})" if has_sql(source) else match[0]

    return TABLE_REFERENCE_PATTERN.sub(
        inline_reference, _files()[name].read_text(encoding="utf-8")
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
