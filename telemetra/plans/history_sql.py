"""Reference SQL (DuckDB dialect) for the history jobs in ``history.py``."""


def _value(i: int) -> str:
    return f"CASE WHEN trim(p[{i}]) IN ('', '-') THEN NULL ELSE TRY_CAST(trim(p[{i}]) AS DOUBLE) END"


def _ok(i: int) -> str:
    return f"(trim(p[{i}]) IN ('', '-') OR TRY_CAST(trim(p[{i}]) AS DOUBLE) IS NOT NULL)"


_NAMES = ["temperature", "humidity", "pressure", "direction", "speed", "gust"]

# Parsed data lines, one per (file, time), the greatest line number winning.
ASSEMBLED = (
    """
assembled AS (
  SELECT file_name, ts, """
    + ", ".join(_NAMES)
    + """ FROM (
    SELECT file_name, line_no,
      try_strptime(trim(p[1]) || '-' || trim(p[2]) || '-' || trim(p[3]) || ' ' || trim(p[4]), '%Y-%m-%d %H:%M') AS ts, """
    + ", ".join(f"{_value(6 + i)} AS {n}" for i, n in enumerate(_NAMES))
    + """, len(p) = 11 AND """
    + " AND ".join(_ok(6 + i) for i in range(6))
    + """ AS ok
    FROM (SELECT file_name, line_no, string_split(line, ',') AS p FROM history_lines WHERE line_no > 1)
  ) WHERE ok AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_name, ts ORDER BY line_no DESC) = 1
)"""
)

ASSEMBLE_TIMESTAMP_SQL = "WITH " + ASSEMBLED + "\nSELECT * FROM assembled\n"


def regular_series(src: str, keys: str, cols: list[str], out: str) -> str:
    """CTEs resampling ``src`` to 10-minute buckets by the mean, then interpolating by row position."""
    avgs = ", ".join(f"avg({c}) AS {c}" for c in cols)
    fills = []
    for c in cols:
        pv = f"last_value({c} IGNORE NULLS) OVER up"
        pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER up"
        nv = f"last_value({c} IGNORE NULLS) OVER down"
        np_ = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER down"
        fills.append(f"{pv} AS pv_{c}, {pp} AS pp_{c}, {nv} AS nv_{c}, {np_} AS np_{c}")
    finals = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN pp_{c} IS NULL THEN NULL WHEN np_{c} IS NULL THEN pv_{c} "
        f"ELSE pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) END AS {c}"
        for c in cols
    )
    return f"""
{out}_buckets AS (
  SELECT {keys}, time_bucket(INTERVAL 10 MINUTE, ts) AS ts, {avgs} FROM {src} GROUP BY ALL
),
{out}_grid AS (
  SELECT {keys}, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS ts
  FROM (SELECT {keys}, min(ts) AS lo, max(ts) AS hi FROM {out}_buckets GROUP BY {keys})
),
{out}_resampled AS (
  SELECT g.{keys}, g.ts, {", ".join("b." + c for c in cols)} FROM {out}_grid g LEFT JOIN {out}_buckets b USING ({keys}, ts)
),
{out}_pos AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS pos FROM {out}_resampled),
{out}_nb AS (
  SELECT *, {", ".join(fills)} FROM {out}_pos
  WINDOW up AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         down AS (PARTITION BY {keys} ORDER BY ts DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
{out} AS (SELECT {keys}, ts, {finals} FROM {out}_nb)"""


FEATURES = (
    ASSEMBLED
    + ","
    + regular_series("assembled", "file_name", _NAMES, "filled")
    + """,
features AS (
  SELECT file_name, ts, pressure, humidity, temperature,
    speed * cos(radians(direction)) AS wx, speed * sin(radians(direction)) AS wy,
    gust * cos(radians(direction)) AS max_wx, gust * sin(radians(direction)) AS max_wy,
    sin(epoch_us(ts) / 1e6 * 2 * pi() / 86400) AS day_sin, cos(epoch_us(ts) / 1e6 * 2 * pi() / 86400) AS day_cos,
    sin(epoch_us(ts) / 1e6 * 2 * pi() / (365.2425 * 86400)) AS year_sin, cos(epoch_us(ts) / 1e6 * 2 * pi() / (365.2425 * 86400)) AS year_cos
  FROM filled
)"""
)

HISTORY_FEATURES_SQL = "WITH " + FEATURES + "\nSELECT * FROM features\n"

CHRONOLOGICAL_SPLIT_SQL = (
    "WITH "
    + FEATURES
    + """
SELECT * EXCLUDE (r, n), CASE WHEN r < floor(n * 0.7) THEN 'train' WHEN r < floor(n * 0.9) THEN 'val' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY ts) - 1 AS r, count(*) OVER (PARTITION BY file_name) AS n FROM features)
"""
)

WIND_VECTORS_SQL = (
    "WITH "
    + ASSEMBLED
    + """
SELECT file_name, ts, speed * cos(radians(direction)) AS wx, speed * sin(radians(direction)) AS wy,
  gust * cos(radians(direction)) AS max_wx, gust * sin(radians(direction)) AS max_wy FROM assembled
"""
)

CYCLIC_TIME_FEATURES_SQL = (
    "WITH "
    + ASSEMBLED
    + """
SELECT file_name, ts,
  sin(epoch_us(ts) / 1e6 * 2 * pi() / 86400) AS day_sin, cos(epoch_us(ts) / 1e6 * 2 * pi() / 86400) AS day_cos,
  sin(epoch_us(ts) / 1e6 * 2 * pi() / (365.2425 * 86400)) AS year_sin, cos(epoch_us(ts) / 1e6 * 2 * pi() / (365.2425 * 86400)) AS year_cos
FROM assembled
"""
)
