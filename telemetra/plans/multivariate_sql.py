"""Reference SQL (DuckDB dialect) for the multivariate jobs in ``multivariate.py``."""

from telemetra.plans.history_sql import regular_series
from telemetra.plans.readings_sql import ENRICHED_READINGS_SQL

SENSORS = ["ILMA", "ILMANPAINE", "ILMAN_KOSTEUS", "KESKITUULI", "MAKSIMITUULI", "TUULENSUUNTA"]

# Sessions: a new one starts when a reading is more than a minute after the previous one.
SESSIONS = ENRICHED_READINGS_SQL + """,
named AS (SELECT * FROM enriched WHERE sensor_name IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY station_id ORDER BY ts, "offset", "partition", topic) <= 60000000
                 THEN 0 ELSE 1 END AS starts
  FROM named
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY station_id ORDER BY ts, "offset", "partition", topic ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
),
last_per_name AS (
  SELECT station_id, sid, sensor_name, value FROM numbered
  QUALIFY row_number() OVER (PARTITION BY station_id, sid, sensor_name ORDER BY "offset" DESC, "partition" DESC, topic DESC) = 1
),
session_heads AS (
  SELECT station_id, sid, date_trunc('second', min(ts)) AS ts,
    arg_max(geohash, struct_pack(o := "offset", p := "partition", t := topic)) AS geohash
  FROM numbered GROUP BY station_id, sid
),
wide AS (
  SELECT h.station_id, h.ts, """ + ", ".join(
    f"max(CASE WHEN l.sensor_name = '{s}' THEN l.value END) AS {s}" for s in SENSORS
) + """, h.geohash
  FROM session_heads h JOIN last_per_name l USING (station_id, sid)
  GROUP BY h.station_id, h.sid, h.ts, h.geohash
)"""

WIDEN_MEASUREMENTS_SQL = "WITH " + SESSIONS[len("WITH "):] + "\nSELECT * FROM wide\n"

SERIES = SESSIONS + "," + regular_series("wide", "station_id", SENSORS, "filled")

RESAMPLE_MEAN_SQL = SERIES + "\nSELECT * FROM filled_resampled\n"

INTERPOLATE_LINEAR_SQL = SERIES + "\nSELECT * FROM filled\n"

TAKE_STEPS_SQL = SERIES + """
SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts) <= 144
"""

MELT_FEATURES_SQL = SERIES + """
SELECT station_id, ts, "column", value FROM filled UNPIVOT INCLUDE NULLS (value FOR "column" IN (""" + ", ".join(SENSORS) + "))\n"

SELECT_FEATURES_SQL = SESSIONS + """
SELECT station_id, ts, ILMANPAINE AS pressure, ILMAN_KOSTEUS AS humidity, ILMA AS temperature,
  TUULENSUUNTA AS direction, KESKITUULI AS speed, MAKSIMITUULI AS gust FROM wide
"""

_FEATS = ["pressure", "humidity", "temperature", "direction", "speed", "gust"]

LIVE_FEATURES = SESSIONS + """,
selected AS (
  SELECT station_id, ts, ILMANPAINE AS pressure, ILMAN_KOSTEUS AS humidity, ILMA AS temperature,
    TUULENSUUNTA AS direction, KESKITUULI AS speed, MAKSIMITUULI AS gust FROM wide
),""" + regular_series("selected", "station_id", _FEATS, "live")[1:]

COMPLETE_ROWS_SQL = LIVE_FEATURES + """
SELECT * FROM live WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _FEATS) + "\n"

HISTOGRAM_2D_SQL = SESSIONS + """,
pts AS (SELECT TUULENSUUNTA AS x, KESKITUULI AS y FROM wide WHERE TUULENSUUNTA IS NOT NULL AND KESKITUULI IS NOT NULL),
b AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts),
binned AS (
  SELECT CASE WHEN x1 = x0 THEN 1 ELSE CAST(least(floor((x - x0) / ((x1 - x0) / 50)) + 1, 50) AS INTEGER) END AS x_bin,
         CASE WHEN y1 = y0 THEN 1 ELSE CAST(least(floor((y - y0) / ((y1 - y0) / 50)) + 1, 50) AS INTEGER) END AS y_bin,
         x0, x1, y0, y1
  FROM pts, b
)
SELECT x_bin, y_bin, x0 + (x_bin - 1) * CASE WHEN x1 = x0 THEN 0 ELSE (x1 - x0) / 50 END AS x_low,
  y0 + (y_bin - 1) * CASE WHEN y1 = y0 THEN 0 ELSE (y1 - y0) / 50 END AS y_low, count(*) AS n
FROM binned GROUP BY ALL
"""

PROFILE_COLUMNS_SQL = SESSIONS + """,
long AS (SELECT station_id, "column", value FROM wide UNPIVOT INCLUDE NULLS (value FOR "column" IN (""" + ", ".join(SENSORS) + """)))
SELECT "column", count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max,
  (SELECT count(DISTINCT station_id) FROM wide) AS stations
FROM long GROUP BY "column"
"""
