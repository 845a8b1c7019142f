"""Reference SQL queries that define the expected output of the jobs.

Each job whose result can be specified exactly has a ``.sql`` file of the same name next to its module. The SQL
uses the DuckDB dialect, reads views named after the tables, and favors clarity over performance. The tests
compare each such job against its query. A ``${name}`` placeholder expands to the query in ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Return the SQL for a job or shared subquery, with all placeholders expanded."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            subquery: f"(\n{definition(subquery)})"
            for subquery in template.get_identifiers()
        }
    )
