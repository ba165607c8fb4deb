"""Reference implementations of the named jobs in DuckDB SQL.

A job's reference query is the file ``sql/<job name>.sql`` in the job's package. It is written for clarity rather
than scale, shares no code with the job, and refers to the data directory's tables by name. The tests compare
the two results. The macros below are expanded on load, so that each query is self-contained.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_MACROS = {
    "wall_time": r"""CASE WHEN {0} NOT LIKE '0000%'
        AND regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?')
        THEN TRY_CAST(left({0}, 26) AS TIMESTAMP) END""",
    "number": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *')
        THEN CAST(trim({0}, ' ') AS DOUBLE) + CAST(0 AS DOUBLE) END""",
    "finite": "CASE WHEN isfinite(number({0})) THEN number({0}) END",
    "copied": "CASE WHEN isfinite(number({0})) THEN trim({0}, ' ') END",
    "in_archive_span": "{0} BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2014-12-31 23:59:59'",
    "period": "CASE WHEN hour({0}) < 6 THEN 4 WHEN hour({0}) < 12 THEN 1 WHEN hour({0}) < 18 THEN 2 ELSE 3 END",
    "is_jam": "NOT isnan({0}) AND NOT isnan({1}) AND {0} <> 0 AND {0} < {1} * CAST({2} AS DOUBLE)",
    "default_line": """concat_ws(' ', {0}.label, '1:' || hour({0}.t), '2:' || isodow({0}.t), '3:' || period({0}.t),
        '4:' || copied({0}.rainfall), '5:' || copied({0}.temperature))""",
    "csv_field": """nullif(trim(regexp_extract_all({0} || ',', '("[^"]*"|[^,]*),', 1)[{1}], '"'), '')""",
    "csv_readings": """SELECT file_id, line_no, csv_field(line_text, 1) AS sensor_id, csv_field(line_text, 2) AS ts,
        csv_field(line_text, 3) AS registration, csv_field(line_text, 4) AS velocity,
        csv_field(line_text, 5) AS rainfall, csv_field(line_text, 6) AS temperature,
        csv_field(line_text, 7) AS latitude, csv_field(line_text, 8) AS longitude,
        csv_field(line_text, 9) AS completeness FROM {0} WHERE trim(line_text, ' ') <> ''""",
    "csv_top_speeds": """SELECT csv_field(line_text, 1) AS sensor_id_mv, csv_field(line_text, 2) AS max_velocity
        FROM {0} WHERE trim(line_text, ' ') <> ''""",
    "parsed": "SELECT *, wall_time(ts) AS t, number(velocity) AS v FROM {0}",
    "series": "SELECT * FROM parsed({0}) WHERE sensor_id IS NOT NULL AND in_archive_span(t)",
    "examples": """SELECT *, is_jam(v, mv, 0.5) AS jam, CASE WHEN is_jam(v, mv, 0.5) THEN 0 ELSE 1 END AS label
        FROM series({0}) JOIN (SELECT *, number(max_velocity) AS mv FROM {1}) ON sensor_id = sensor_id_mv
        WHERE v IS NOT NULL AND mv IS NOT NULL""",
    "located": """SELECT * FROM (SELECT *, finite(latitude) AS lat, finite(longitude) AS lon FROM {0})
        WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w., ]+)\)")


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query with macros expanded, or ``None`` if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_macros(path.read_text(encoding="utf-8")) if path.exists() else None


def _expand_macros(sql: str) -> str:
    return _MACRO_CALL_PATTERN.sub(
        lambda m: f"({_expand_macros(_SQL_MACROS[m[1]].format(*m[2].split(', ')))})",
        sql,
    )
