"""How webhook bodies drift: which fields came, went or changed type, and when."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NAMES = {dict: "object", list: "array", str: "string", bytes: "number", bool: "boolean", type(None): "null"}


def _no_json(text: str) -> None:
    raise ValueError(text)


def body_fields(body: str) -> set[tuple[str, str]] | None:
    """``(path, type)`` of every value in a JSON text; None if it isn't valid.

    The path is the value's JSON Pointer with ``*`` for a place in an array.
    """
    try:
        # Numbers are only told apart from strings, whatever their length.
        root = json.loads(body, parse_int=str.encode, parse_float=str.encode, parse_constant=_no_json)
    except ValueError:
        return None
    found, open_values = set(), [("", root)]
    while open_values:
        path, value = open_values.pop()
        found.add((path, _NAMES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", v) for name, v in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}/*", v) for v in value]
    return found


def _batch_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per batch, so that only one row per field and batch is shuffled."""
    for batch in batches:
        counts: dict[tuple[str, str], list] = {}
        for day, body in zip(batch.column("day").to_pylist(), batch.column("body").to_pylist()):
            for field in body_fields(body or "") or ():
                known = counts.setdefault(field, [0, day, day])
                counts[field] = [known[0] + 1, min(known[1], day), max(known[2], day)]
        rows = [(*field, *found) for field, found in counts.items()]
        types = (pa.string(), pa.string(), pa.int64(), pa.date32(), pa.date32())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                         names=["path", "json_type", "bodies", "first_day", "last_day"])


def field_history(bodies: DataFrame) -> DataFrame:
    """One row per field and type of the ``body`` texts received so far.

    ``appeared`` and ``vanished`` compare its days with those of all valid
    bodies, each of which has one value at the path ``""``.
    """
    days = bodies.select(F.to_date("received_at").alias("day"), "body")
    counted = days.mapInArrow(_batch_fields, "path string, json_type string, bodies long, first_day date, last_day date")
    fields = counted.groupBy("path", "json_type").agg(
        F.sum("bodies").alias("bodies"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    # One row per field of all bodies: a small table, whatever the feed's size.
    everything = Window.partitionBy()
    return fields.select(
        "path", "json_type", "bodies", "first_day", "last_day",
        (F.col("first_day") > F.min("first_day").over(everything)).alias("appeared"),
        (F.col("last_day") < F.max("last_day").over(everything)).alias("vanished"))


# DuckDB statement over the stored tables; it walks down the values level by level.
FIELD_HISTORY_SQL = """
WITH RECURSIVE bodies AS (
  SELECT received_at, body FROM webhooks UNION ALL SELECT received_at, body FROM webhook_archive
), valid AS (
  SELECT row_number() OVER () AS id, CAST(received_at AS DATE) AS day, CAST(body AS JSON) AS v FROM bodies WHERE json_valid(body)
), walk AS (
  SELECT id, day, '' AS path, v FROM valid
  UNION ALL
  SELECT id, day, path || '/' || CASE WHEN json_type(v) = 'ARRAY' THEN '*' ELSE replace(replace(e.key, '~', '~0'), '/', '~1') END, e.value
  FROM walk, LATERAL (
    SELECT unnest(json_keys(v)) AS key, unnest(list_transform(json_keys(v), lambda k: json_extract(v, '$."' || k || '"'))) AS value WHERE json_type(v) = 'OBJECT'
    UNION ALL SELECT '*', unnest(json_extract(v, '$[*]')) WHERE json_type(v) = 'ARRAY') e
), typed AS (
  SELECT *, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type FROM walk
)
SELECT path, json_type, count(DISTINCT id) AS bodies, min(day) AS first_day, max(day) AS last_day,
       min(day) > (SELECT min(day) FROM valid) AS appeared, max(day) < (SELECT max(day) FROM valid) AS vanished
FROM typed GROUP BY path, json_type
"""
