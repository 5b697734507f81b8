"""The DuckDB statements that say what the queries return. The tests compare the two.

Each package keeps one `sql/<name>.sql` per result. `{{name}}` stands for another one as a subquery.
"""

import re
from pathlib import Path

_LIBRARY_ROOT = Path(__file__).parent


def load_statements(*more_roots: Path) -> dict[str, str]:
    """All statements of the library's packages, and of those below further folders, by name."""
    texts = {
        path.stem: path.read_text(encoding="utf-8")
        for root in (_LIBRARY_ROOT, *more_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }

    def expanded(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda used: f"(\n{expanded(used[1])})", texts[name]
        )

    return {name: expanded(name) for name in texts}
