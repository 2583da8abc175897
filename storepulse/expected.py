"""Reference SQL that defines each job's expected output, for validation on another engine.

Each package keeps its statements in `sql/`, written in DuckDB's dialect against the archive tables.
A statement can reference another by file name, and `$parsed_time` is a placeholder for the parsed
`order_time`. The statements are deliberately naive and share no code with the jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PARSED_TIME = r"""(
    try_cast(regexp_extract(
        order_time,
        '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?)'
        || '( *|(Z|[+-]\d\d(:?\d\d)?) *)$', 1) AS TIMESTAMP)
    - to_minutes(
        CASE WHEN regexp_matches(order_time, '^ *\d{4}-\d\d-\d\d[Z+-]') THEN NULL
             WHEN regexp_matches(order_time, ':\d\d[.\d]*-') THEN -1 ELSE 1 END
        * (60 * coalesce(try_cast(regexp_extract(order_time, ':[.\d]+[+-](\d\d)', 1) AS INT), 0)
           + coalesce(
               try_cast(regexp_extract(order_time, ':[.\d]+[+-]\d\d:?(\d\d)', 1) AS INT), 0)))
)"""


@cache
def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file name without the extension."""
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def compose_query(name: str, **replacements: str) -> str:
    """Build a runnable query for the statement `name`, with its dependencies as CTEs.

    `replacements` maps a statement or archive table name to a complete query that overrides it. A
    statement can declare its own override with a line like `-- with silver_clean = silver_upsert`.
    """
    overrides = re.findall(
        r"^-- with (\w+) = (\w+)$", load_statements()[name], re.MULTILINE
    )
    ctes = replacements | {
        target: compose_query(source) for target, source in overrides
    }

    def add_cte(relation: str) -> None:
        sql = load_statements()[relation]
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if dependency in load_statements() and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql.replace("$parsed_time", PARSED_TIME)

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql}\n)" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
