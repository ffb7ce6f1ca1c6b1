"""DuckDB SQL reference implementations of the Spark queries with the same names.

They are written independently of the Spark code, for clarity rather than speed, and the tests
compare the results. A ``{name}`` placeholder expands to the named statement as a subquery; files
prefixed with an underscore are used only as subqueries.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    matches = (
        re.fullmatch(r"([a-z]\w*)\.sql", file.name)
        for file in files(__name__).iterdir()
    )
    return sorted(match[1] for match in matches if match)


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
