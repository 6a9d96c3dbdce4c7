"""Reference SQL (DuckDB dialect) for the reading-log jobs, used to test them.

Each constant computes what the job of the same name in ``readings.py``
computes, over the landed tables registered as views under their names.
Times are returned as naive UTC timestamps.  The as-of join is written
independently of the job's interval join: every earlier change is ranked
per reading, and the greatest (ts_ms, seq) is kept.
"""

# Classification of raw records, in the order of the checks.
CLASSIFIED_RAW = r"""
classified AS (
  SELECT *,
    CASE WHEN station_id IS NULL THEN 'bad_key'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN tt IS NULL THEN 'no_time'
         WHEN secs IS NULL THEN 'bad_time'
         WHEN vt IS NULL THEN 'no_value'
         WHEN num IS NULL THEN 'bad_value'
         WHEN st IS NULL THEN 'no_sensor'
         WHEN sensor_id IS NULL THEN 'bad_sensor' END AS error
  FROM (
    SELECT *,
      CASE WHEN tt IN ('UBIGINT', 'BIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(ttxt, '[0-9]+'))
           THEN CASE WHEN TRY_CAST(ttxt AS BIGINT) BETWEEN -62135596800 AND 253402300799 THEN TRY_CAST(ttxt AS BIGINT) END END AS secs,
      CASE WHEN vt IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(vtxt AS DOUBLE) END AS num,
      CASE WHEN st IN ('UBIGINT', 'BIGINT') OR (st = 'VARCHAR' AND regexp_full_match(stxt, '[0-9]+'))
           THEN TRY_CAST(stxt AS INTEGER) END AS sensor_id
    FROM (
      SELECT *,
        CASE WHEN is_obj THEN json_type(value, '$.time') END AS tt,
        CASE WHEN is_obj THEN value ->> '$.time' END AS ttxt,
        CASE WHEN is_obj THEN json_type(value, '$.value') END AS vt,
        CASE WHEN is_obj THEN value ->> '$.value' END AS vtxt,
        CASE WHEN is_obj THEN json_type(value, '$.sensorId') END AS st,
        CASE WHEN is_obj THEN value ->> '$.sensorId' END AS stxt
      FROM (
        SELECT r.*,
          CASE WHEN regexp_full_match(coalesce(key, ''), '\s*-?[0-9]+\s*') THEN TRY_CAST(trim(key) AS INTEGER) END AS station_id,
          coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
        FROM readings_log r
      )
    )
  )
),
observations AS (
  SELECT DISTINCT topic, "partition", "offset", station_id, sensor_id, num AS value,
    make_timestamp(secs * 1000000) AS ts, "timestamp" AS arrived,
    CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS arrived_ms
  FROM classified WHERE error IS NULL
)"""

# Change log with the id of every change and its feed.
CHANGES = r"""
changes AS (
  SELECT seq, source_table, op, ts_ms, before, after,
    CASE WHEN source_table LIKE 'weather%' THEN 'weather' ELSE 'tms' END AS feed,
    ends_with(source_table, '_stations') AS is_station,
    (op IS NULL OR op = 'd') AS deleted,
    coalesce(
      CAST(CASE WHEN ends_with(source_table, '_stations') THEN after.roadstationid ELSE after.sensorid END AS VARCHAR),
      CAST(CASE WHEN ends_with(source_table, '_stations') THEN before.roadstationid ELSE before.sensorid END AS VARCHAR),
      CAST(TRY_CAST(trim(CASE WHEN ends_with(source_table, '_stations') THEN json_extract_string(key, '$.roadstationid')
                              ELSE json_extract_string(key, '$.sensorid') END) AS BIGINT) AS VARCHAR)) AS key_id
  FROM dimension_changes
)"""

# Geohash of (latitude, longitude) at precision 6, by spreading the bits of
# the 15-bit cell indexes and interleaving them (longitude first).
GEOHASH_OF = r"""
geo AS (
  SELECT *,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN
      substr(abc, CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr(abc, CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) ||
      substr(abc, CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr(abc, CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) ||
      substr(abc, CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr(abc, CAST((code & 31) + 1 AS INTEGER), 1) END AS geohash
  FROM (
    SELECT *, '0123456789bcdefghjkmnpqrstuvwxyz' AS abc, (x4 << 1) | y4 AS code
    FROM (
      SELECT *,
        (x0 | (x0 << 8)) & 16711935 AS x1, (x1 | (x1 << 4)) & 252645135 AS x2,
        (x2 | (x2 << 2)) & 858993459 AS x3, (x3 | (x3 << 1)) & 1431655765 AS x4,
        (y0 | (y0 << 8)) & 16711935 AS y1, (y1 | (y1 << 4)) & 252645135 AS y2,
        (y2 | (y2 << 2)) & 858993459 AS y3, (y3 | (y3 << 1)) & 1431655765 AS y4
      FROM (
        SELECT *,
          CAST(least(greatest(floor((longitude + 180.0) / 360.0 * 32768), 0), 32767) AS BIGINT) AS x0,
          CAST(least(greatest(floor((latitude + 90.0) / 180.0 * 32768), 0), 32767) AS BIGINT) AS y0
        FROM geo_input
      )
    )
  )
)"""

ENRICHED_READINGS_SQL = (
    "WITH " + CLASSIFIED_RAW + "," + CHANGES + r""",
station_pick AS (
  SELECT o.*, c.deleted AS s_deleted, c.after.latitude AS latitude, c.after.longitude AS longitude
  FROM observations o JOIN changes c
    ON c.is_station AND c.feed = CASE o.topic WHEN 'road.weather.raw' THEN 'weather' WHEN 'road.traffic.raw' THEN 'tms' END
   AND TRY_CAST(c.key_id AS INTEGER) = o.station_id AND c.ts_ms <= o.arrived_ms
  QUALIFY row_number() OVER (PARTITION BY o.topic, o."partition", o."offset" ORDER BY c.ts_ms DESC, c.seq DESC) = 1
),
sensor_pick AS (
  SELECT o.*, c.deleted AS x_deleted, c.after.name AS sensor_name, c.after.unit AS unit
  FROM station_pick o JOIN changes c
    ON NOT c.is_station AND c.feed = CASE o.topic WHEN 'road.weather.raw' THEN 'weather' WHEN 'road.traffic.raw' THEN 'tms' END
   AND TRY_CAST(c.key_id AS INTEGER) = o.sensor_id AND c.ts_ms <= o.arrived_ms
  WHERE NOT o.s_deleted
  QUALIFY row_number() OVER (PARTITION BY o.topic, o."partition", o."offset" ORDER BY c.ts_ms DESC, c.seq DESC) = 1
),
geo_input AS (SELECT * FROM sensor_pick WHERE NOT x_deleted),
"""
    + GEOHASH_OF
    + r""",
enriched AS (
  SELECT station_id, sensor_id, sensor_name, value, unit, ts, latitude, longitude, geohash, topic, "partition", "offset", arrived
  FROM geo
)
"""
)

ENRICH_READINGS_SQL = ENRICHED_READINGS_SQL + """
SELECT station_id, sensor_id, sensor_name, value, unit, ts, latitude, longitude, geohash, topic, "partition", "offset" FROM enriched
"""

PARSE_OBSERVATIONS_SQL = "WITH " + CLASSIFIED_RAW + """
SELECT topic, "partition", "offset", station_id, sensor_id, value, ts, arrived FROM observations
"""

SPLIT_DEAD_LETTERS_SQL = "WITH " + CLASSIFIED_RAW + """
SELECT DISTINCT topic, "partition", "offset", key, value, error FROM classified WHERE error IS NOT NULL
"""

FILTER_VALID_RAW_SQL = r"""
SELECT key, value, topic, "partition", "offset", "timestamp" FROM readings_log
WHERE key IS NOT NULL AND regexp_matches(key, '\S')
  AND coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' AND json_type(value, '$.time') IS NOT NULL END, false)
"""

DIMENSION_SNAPSHOT_SQL = "WITH " + CHANGES + """
SELECT source_table, CAST(key_id AS INTEGER) AS id, after.name AS name,
  CASE WHEN is_station THEN after.latitude END AS latitude, CASE WHEN is_station THEN after.longitude END AS longitude,
  CASE WHEN NOT is_station THEN after.unit END AS unit, CASE WHEN NOT is_station THEN after.accuracy END AS accuracy
FROM changes WHERE key_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_table, key_id ORDER BY seq DESC) = 1 AND NOT deleted
"""

HOURLY_AVERAGE_SQL = ENRICHED_READINGS_SQL + """
SELECT station_id, sensor_id, 'ILMA' AS sensor_name, avg(value) AS avg_value,
  time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end
FROM enriched WHERE sensor_name = 'ILMA'
GROUP BY station_id, sensor_id, time_bucket(INTERVAL 1 HOUR, ts)
"""

HOURLY_SENSOR_STATS_SQL = ENRICHED_READINGS_SQL + """
SELECT station_id, sensor_id, sensor_name, unit, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
  avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS n, max(ts) AS last_ts
FROM enriched GROUP BY station_id, sensor_id, sensor_name, unit, time_bucket(INTERVAL 1 HOUR, ts)
"""

STATION_MESSAGE_COUNTS_SQL = ENRICHED_READINGS_SQL + """
SELECT station_id, count(*) AS message_count FROM enriched GROUP BY station_id
"""

HOURLY_COUNT_REPORT_SQL = ENRICHED_READINGS_SQL + """
SELECT station_id, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS n FROM enriched
WHERE ts >= TIMESTAMP '2026-03-09 11:00:00' AND ts < TIMESTAMP '2026-03-09 13:00:00'
GROUP BY ALL ORDER BY station_id, window_start
"""

LATEST_VALUE_CACHE_SQL = ENRICHED_READINGS_SQL + """
SELECT 'cache-' || station_id || '.' || sensor_id AS cache_key, station_id, sensor_id,
  json_object('sensorName', sensor_name, 'sensorValue', value, 'sensorUnit', unit, 'measuredTime', epoch_ms(ts)) AS entry
FROM enriched
QUALIFY row_number() OVER (PARTITION BY station_id, sensor_id ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1
"""

TRAILING_STATS_SQL = ENRICHED_READINGS_SQL + """
SELECT topic, "partition", "offset", station_id, sensor_id, ts,
  avg(value) OVER w AS avg_value, min(value) OVER w AS min_value, max(value) OVER w AS max_value, count(*) OVER w AS n
FROM enriched
WINDOW w AS (PARTITION BY station_id, sensor_id ORDER BY epoch_ms(ts) RANGE BETWEEN 3600000 PRECEDING AND CURRENT ROW)
"""

JOIN_DIMENSION_ASOF_SQL = "WITH " + CLASSIFIED_RAW + "," + CHANGES + r""",
station_pick AS (
  SELECT o.*, c.deleted AS s_deleted, c.after.latitude AS latitude, c.after.longitude AS longitude
  FROM observations o JOIN changes c
    ON c.is_station AND c.feed = CASE o.topic WHEN 'road.weather.raw' THEN 'weather' WHEN 'road.traffic.raw' THEN 'tms' END
   AND TRY_CAST(c.key_id AS INTEGER) = o.station_id AND c.ts_ms <= o.arrived_ms
  QUALIFY row_number() OVER (PARTITION BY o.topic, o."partition", o."offset" ORDER BY c.ts_ms DESC, c.seq DESC) = 1
),
geo_input AS (SELECT * FROM station_pick WHERE NOT s_deleted),
""" + GEOHASH_OF + """
SELECT topic, "partition", "offset", station_id, sensor_id, value, ts, latitude, longitude, geohash FROM geo
"""

SESSION_MULTIVARIATE_SQL = ENRICHED_READINGS_SQL + """,
named AS (SELECT * FROM enriched WHERE sensor_name IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY station_id ORDER BY ts, "offset", "partition", topic) <= 60000000
                 THEN 0 ELSE 1 END AS starts
  FROM named
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY ts, "offset", "partition", topic ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
),
last_per_name AS (
  SELECT station_id, sid, sensor_name, value FROM numbered
  QUALIFY row_number() OVER (PARTITION BY station_id, sid, sensor_name ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1
),
sessions AS (
  SELECT station_id, sid, date_trunc('second', min(ts)) AS ts,
    arg_max(geohash, struct_pack(o := "offset", p := "partition", t := topic)) AS geohash
  FROM numbered GROUP BY station_id, sid
)
SELECT s.station_id, s.ts, s.geohash, m.measurements
FROM sessions s JOIN (
  SELECT station_id, sid, map_from_entries(list(struct_pack(k := sensor_name, v := value) ORDER BY sensor_name)) AS measurements
  FROM last_per_name GROUP BY station_id, sid) m USING (station_id, sid)
"""

# Current station and sensor tables (latest change per id, deletes removed), with the feed of each.
CURRENT = CHANGES + """,
current AS (
  SELECT feed, is_station, CAST(key_id AS INTEGER) AS id, after FROM changes WHERE key_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_table, key_id ORDER BY seq DESC) = 1 AND NOT deleted
)"""

_FEED_OF_TOPIC = "CASE o.topic WHEN 'road.weather.raw' THEN 'weather' WHEN 'road.traffic.raw' THEN 'tms' END"

JOIN_STATIONS_SQL = "WITH " + CLASSIFIED_RAW + "," + CURRENT + """,
geo_input AS (
  SELECT o.*, c.after.latitude AS latitude, c.after.longitude AS longitude
  FROM observations o JOIN current c ON c.is_station AND c.feed = """ + _FEED_OF_TOPIC + """ AND c.id = o.station_id
),""" + GEOHASH_OF + """
SELECT topic, "partition", "offset", station_id, sensor_id, value, ts, latitude, longitude, geohash FROM geo
"""

JOIN_SENSORS_SQL = "WITH " + CLASSIFIED_RAW + "," + CURRENT + """
SELECT o.topic, o."partition", o."offset", o.station_id, o.sensor_id, c.after.name AS sensor_name, c.after.unit AS unit, o.value, o.ts
FROM observations o JOIN current c ON NOT c.is_station AND c.feed = """ + _FEED_OF_TOPIC + """ AND c.id = o.sensor_id
"""

GEOHASH_INDEX_SQL = "WITH " + CHANGES + """,
geo_input AS (
  SELECT source_table, CAST(key_id AS INTEGER) AS station_id, after.latitude AS latitude, after.longitude AS longitude
  FROM changes WHERE is_station AND key_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_table, key_id ORDER BY seq DESC) = 1 AND NOT deleted
),""" + GEOHASH_OF + """
SELECT source_table, station_id, latitude, longitude, geohash FROM geo
"""

CONVERT_EPOCH_SQL = ENRICHED_READINGS_SQL + """
SELECT topic, "partition", "offset", CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS epoch_s,
  CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS epoch_ms, make_timestamp(CAST(floor(epoch_us(ts) / 1000) AS BIGINT) * 1000) AS ts_back,
  strftime(ts, '%Y%m') AS month
FROM enriched
"""

REKEY_SQL = ENRICHED_READINGS_SQL + """
SELECT topic, "partition", "offset", station_id || '-' || sensor_id AS group_key, CAST(station_id AS VARCHAR) AS out_key FROM enriched
"""

FILTER_SENSOR_SQL = ENRICHED_READINGS_SQL + """
SELECT topic, "partition", "offset", sensor_name, value, ts FROM enriched WHERE sensor_name IS NOT NULL
"""

OBSERVATION_MONTHS_SQL = ENRICHED_READINGS_SQL + """,
placed AS (
  SELECT *, strftime(ts, '%Y%m') AS month,
    row_number() OVER (PARTITION BY station_id, sensor_id, ts ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1 AS last
  FROM enriched
)
SELECT station_id, month, count(*) AS appended, count(*) FILTER (last) AS stored, min(ts) AS first_ts, max(ts) AS last_ts,
  sum(value::FLOAT::DOUBLE) FILTER (last) AS value_sum
FROM placed GROUP BY station_id, month
"""
