"""Reference SQL (DuckDB dialect) for the ingest and catalogue jobs in ``ingest.py``."""

from telemetra.plans.readings_sql import DIMENSION_SNAPSHOT_SQL

INGEST_DEVICE_MESSAGES_SQL = r"""
WITH m AS (
  SELECT *, string_split(topic, '/') AS parts,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj
  FROM device_messages
),
t AS (
  SELECT *,
    CASE WHEN len(parts) = 3 THEN CASE parts[1] WHEN 'weather-v2' THEN 'weather' WHEN 'tms-v2' THEN 'tms' END END AS feed,
    CASE WHEN len(parts) = 3 AND regexp_full_match(parts[3], '-?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS sensor,
    CASE WHEN is_obj THEN json_type(payload, '$.time') END AS tt,
    CASE WHEN is_obj THEN payload ->> '$.time' END AS ttxt
  FROM m
),
s AS (
  SELECT *,
    CASE WHEN tt IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ttxt AS BIGINT)
         WHEN tt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(ttxt AS DOUBLE)) AS BIGINT)
         WHEN tt = 'VARCHAR' AND regexp_full_match(ttxt, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(ttxt) AS BIGINT) END AS secs
  FROM t
)
SELECT parts[2] AS key, feed, json_merge_patch(payload, json_object('time', secs, 'sensorId', sensor)) AS payload, received_at
FROM s WHERE feed IS NOT NULL AND sensor IS NOT NULL AND is_obj AND secs IS NOT NULL
"""

LOAD_STATION_CATALOGUE_SQL = r"""
WITH pages AS (
  SELECT * FROM catalogue_pages WHERE kind = 'stations'
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed)
),
f AS (SELECT feed, page_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.features'), 0) AS BIGINT))) AS pos FROM pages),
e AS (SELECT feed, page_id, pos, json_extract(body, '$.features[' || pos || ']') AS ft FROM f)
SELECT feed,
  CASE WHEN json_type(ft, '$.properties.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(ft ->> '$.properties.id' AS INTEGER) END AS station_id,
  ft ->> '$.properties.name' AS name,
  TRY_CAST(ft ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
  TRY_CAST(ft ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude
FROM e WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, station_id ORDER BY page_id DESC, pos DESC) = 1
"""

LOAD_SENSOR_CATALOGUE_SQL = r"""
WITH pages AS (
  SELECT * FROM catalogue_pages WHERE kind = 'sensors'
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY feed)
),
f AS (SELECT feed, page_id, body, unnest(range(CAST(coalesce(json_array_length(body, '$.sensors'), 0) AS BIGINT))) AS pos FROM pages),
e AS (SELECT feed, page_id, pos, json_extract(body, '$.sensors[' || pos || ']') AS s FROM f)
SELECT feed,
  CASE WHEN json_type(s, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s ->> '$.id' AS INTEGER) END AS sensor_id,
  s ->> '$.name' AS name, s ->> '$.unit' AS unit,
  CASE WHEN feed = 'weather' THEN TRY_CAST(s ->> '$.accuracy' AS SMALLINT) END AS accuracy
FROM e WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, sensor_id ORDER BY page_id DESC, pos DESC) = 1
"""

SYNC_CATALOGUE_TABLES_SQL = f"""
WITH wanted AS (
  SELECT feed || '_stations' AS source_table, station_id AS id, {{'name': name, 'latitude': latitude, 'longitude': longitude, 'unit': NULL::VARCHAR, 'accuracy': NULL::SMALLINT}} AS row
  FROM ({LOAD_STATION_CATALOGUE_SQL})
  UNION ALL
  SELECT feed || '_sensors', sensor_id, {{'name': name, 'latitude': NULL::DOUBLE, 'longitude': NULL::DOUBLE, 'unit': unit, 'accuracy': accuracy::SMALLINT}}
  FROM ({LOAD_SENSOR_CATALOGUE_SQL})
),
stored AS (
  SELECT source_table, id, {{'name': name, 'latitude': latitude, 'longitude': longitude, 'unit': unit, 'accuracy': accuracy::SMALLINT}} AS row
  FROM ({DIMENSION_SNAPSHOT_SQL}) WHERE source_table IN (SELECT source_table FROM wanted)
)
SELECT source_table, id, CASE WHEN s.i IS NULL THEN 'insert' WHEN w.i IS NULL THEN 'delete' ELSE 'update' END AS action,
  unnest(CASE WHEN w.i IS NULL THEN s.row ELSE w.row END)
FROM (SELECT *, id AS i FROM stored) s FULL JOIN (SELECT *, id AS i FROM wanted) w USING (source_table, id)
WHERE s.i IS NULL OR w.i IS NULL OR s.row IS DISTINCT FROM w.row
"""
