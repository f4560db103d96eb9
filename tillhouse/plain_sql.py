"""Load the reference SQL queries that define each job's expected output.

Each package keeps its queries in its ``sql`` directory. They run on DuckDB over the source tables
and are not designed to scale. The tests compare the Spark jobs' results against them.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+) (\S+)$", re.MULTILINE)


def load_sql(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from the package, expanding each ``-- include: <package> <name>`` directive."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(*match.groups()), sql)
