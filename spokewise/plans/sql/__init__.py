"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favour obvious correctness over performance, and the tests compare each job with its
reference statement. In the SQL files, `$name` expands to the subquery in `shared/name.sql`, and
`km(lat1, lon1, lat2, lon2)` expands to a great-circle distance expression.
"""

import re
from importlib.resources import files

_DISTANCE_CALL = re.compile(r"\bkm\(([\w.]+), ([\w.]+), ([\w.]+), ([\w.]+)\)")
_SHARED_SUBQUERY = re.compile(r"\$(\w+)")


def list_statement_names() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    file_names = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a job's reference SQL and expand its macros into one self-contained SELECT."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text()
    sql = _SHARED_SUBQUERY.sub(
        lambda match: f"({statement(f'shared/{match[1]}')})", sql
    )
    return _DISTANCE_CALL.sub(_expand_distance_call, sql)


def _expand_distance_call(call: re.Match) -> str:
    lat1, lon1, lat2, lon2 = (f"{argument}::DOUBLE" for argument in call.groups())
    cosine = (
        f"sin(radians({lat1})) * sin(radians({lat2}))"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon1} - {lon2}))"
    )
    return f"""(CASE
        WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NULL THEN NULL
        WHEN {lat1} = {lat2} AND {lon1} = {lon2} THEN 0
        ELSE degrees(acos(greatest(-1, least(1, {cosine})))) * 111.18957696 END)"""
