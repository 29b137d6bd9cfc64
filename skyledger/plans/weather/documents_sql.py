"""DuckDB statements of how hourly documents are read. Tests compare the jobs with them."""

from skyledger.plans.snapshots_sql import parse_local_time
from skyledger.schemas import WEATHER_MEASURES

MEASURES = ", ".join(WEATHER_MEASURES)


def _array(name: str) -> str:
    return f"CASE WHEN json_type(doc, '$.hourly.{name}') = 'ARRAY' THEN doc ->> '$.hourly.{name}[*]' END AS {name}"


def _number(name: str) -> str:
    form = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({name}, '{form}') THEN {name}::DOUBLE END AS {name}"


def parsed(documents: str) -> str:
    """A table of bodies with their arrays, their ``stored_count`` and their first ``fault``, if any."""
    return f"""
    SELECT * EXCLUDE (doc), len(time)::INT AS stored_count,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN coalesce(len(time), 0) = 0 THEN 'no_hours'
                WHEN {" OR ".join(f"len({name}) IS DISTINCT FROM len(time)" for name in WEATHER_MEASURES)}
                THEN 'ragged' END AS fault
    FROM (SELECT *, {", ".join(map(_array, ("time", *WEATHER_MEASURES)))}
          FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM {documents}))
    """


def entries(documents: str) -> str:
    """The entries of a table's usable bodies, with their ``position`` and their ``local_time`` if valid."""
    return f"""
    SELECT * REPLACE ({", ".join(map(_number, WEATHER_MEASURES))}), {parse_local_time("time")} AS local_time
    FROM (SELECT * REPLACE ({", ".join(f"unnest({name}) AS {name}" for name in ("time", *WEATHER_MEASURES))}),
                 unnest(range(stored_count)) AS position
          FROM ({parsed(documents)}) WHERE fault IS NULL)
    """
