"""DuckDB reference queries for joining snapshots to locations. Tests compare the job output against them."""


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    Avoids ``isnan``, which DuckDB optimizes away on Parquet because the column statistics exclude NaN.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the value at ``path``, or null if it is not a JSON number."""
    is_number = f"json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract_string({document}, '{path}')::DOUBLE END"


def parse_local_time(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-ddTHH:mm string as a timestamp, or null if it is malformed."""
    is_well_formed = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d')"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({expr}, '%Y-%m-%dT%H:%M') END"


def _plain_decimal(column: str) -> str:
    return rf"regexp_replace({column}::VARCHAR::DECIMAL(38, 30)::VARCHAR, '(\.\d+?)0*$', '\1')"


def request_batches(locations: str, entity: str) -> str:
    """Return SQL that aggregates the location IDs and coordinates of each batch, ordered by ID."""
    return f"""
    SELECT batch_id, count(*)::INT AS {entity}_count, list({entity}_id ORDER BY {entity}_id) AS {entity}_ids,
           string_agg({_plain_decimal("latitude")}, ',' ORDER BY {entity}_id) AS latitudes,
           string_agg({_plain_decimal("longitude")}, ',' ORDER BY {entity}_id) AS longitudes
    FROM {locations} GROUP BY batch_id
    """


def parse_snapshot_results(snapshots: str) -> str:
    """Return SQL that parses each snapshot's JSON body into a ``results`` list."""
    return f"""
    SELECT snapshot_id, batch_id, polled_at,
           CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]') WHEN 'OBJECT' THEN [doc] END AS results
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM {snapshots})
    """


def join_results_to_locations(
    snapshots: str, locations: str, id_column: str, measures: tuple[str, ...]
) -> str:
    """Return SQL that joins results to locations by position and extracts the ``time`` string and measures."""
    return f"""
    SELECT snapshot_id, polled_at, place.*, json_extract_string(results[seat], '$.current.time') AS time,
           {", ".join(f"{json_number('results[seat]', f'$.current.{name}')} AS {name}" for name in measures)}
    FROM ({parse_snapshot_results(snapshots)}) AS snapshot
    JOIN (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY {id_column}) AS seat,
                 count(*) OVER (PARTITION BY batch_id) AS seats
          FROM {locations}) AS place ON place.batch_id = snapshot.batch_id AND seats = len(results)
    """
