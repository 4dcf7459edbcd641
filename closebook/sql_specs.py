"""Reference SQL that defines each query's expected result, in DuckDB's dialect.

Each statement lives in the ``sql`` directory of its query's package and reads the input tables by
name. They favor clarity over speed, and the tests validate the Spark plans against them.

``$name`` inlines another statement as a subquery. A common table expression that is named after
an input table shadows that table for the statements included below it.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _files()


def statement(name: str) -> str:
    """Load the named statement and expand it into executable SQL."""
    return expand_statements(_files()[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with that statement as a subquery."""
    template = Template(sql)
    subqueries = {name: f"(\n{statement(name)})" for name in template.get_identifiers()}
    return template.safe_substitute(subqueries)
