"""Load the ``.sql`` files next to the jobs, which define each job's result in DuckDB SQL over the input tables."""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_statements() -> dict[str, str]:
    """Return all statements keyed by file stem, expanding each ``{{name}}`` to the named statement as a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in sorted(templates)}
