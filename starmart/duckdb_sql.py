"""Independent reference queries in DuckDB SQL, used to validate the results of the Spark jobs.

Each package stores them in its ``sql`` directory, named after the query. A ``{{name}}`` placeholder
includes the contents of another file, so shared logic such as "valid line" is defined once.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statements() -> dict[str, str]:
    """Return all SQL statements keyed by file stem, with placeholders expanded recursively."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    templates = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def expand_template(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: expand_template(match[1]), templates[name]
        )

    return {name: expand_template(name) for name in sorted(templates)}
