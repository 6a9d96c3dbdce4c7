"""Reference SQL (DuckDB dialect) for the log, metric and storage jobs in ``operations.py``."""

UNITS = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB"]


def readable(expr: str) -> str:
    """SQL text rendering byte count ``expr`` in binary units with two decimals, half to even."""
    whens = " ".join(
        f"WHEN CAST({expr} AS DOUBLE) < {float(1024 ** (i + 1))} THEN printf('%.2f {u}', round_even(CAST({expr} AS DOUBLE) / {float(1024 ** i)}, 2))"
        for i, u in enumerate(UNITS[:-1])
    )
    last = f"printf('%.2f {UNITS[-1]}', round_even(CAST({expr} AS DOUBLE) / {float(1024 ** 6)}, 2))"
    return f"CASE WHEN {expr} IS NULL THEN NULL {whens} ELSE {last} END"


READABLE_SIZES_SQL = f"""
SELECT database, "table", name, {readable('bytes')} AS bytes_text, {readable('data_compressed_bytes')} AS compressed_text,
  {readable('data_uncompressed_bytes')} AS uncompressed_text
FROM table_parts
"""

PARTITION_SIZES_SQL = f"""
SELECT "partition", sum(bytes) AS bytes, {readable('sum(bytes)')} AS size
FROM table_parts WHERE "table" = 'observations_ob' GROUP BY "partition"
"""

TABLE_COMPRESSION_SQL = f"""
SELECT database, "table", sum(data_compressed_bytes) AS compressed_bytes, sum(data_uncompressed_bytes) AS uncompressed_bytes,
  {readable('sum(data_compressed_bytes)')} AS compressed, {readable('sum(data_uncompressed_bytes)')} AS uncompressed,
  CASE WHEN sum(data_compressed_bytes) <> 0 THEN round_even(sum(data_uncompressed_bytes) / sum(data_compressed_bytes), 2) END AS compr_rate,
  sum(rows) AS rows, count(*) AS part_count
FROM table_parts WHERE active = 1 AND database = 'weather' AND "table" LIKE 'observations%'
GROUP BY database, "table" ORDER BY compressed_bytes DESC
"""

COLUMN_COMPRESSION_SQL = f"""
SELECT database, "table", "column",
  sum(column_data_compressed_bytes) AS compressed_bytes, sum(column_data_uncompressed_bytes) AS uncompressed_bytes,
  {readable('sum(column_data_compressed_bytes)')} AS compressed, {readable('sum(column_data_uncompressed_bytes)')} AS uncompressed,
  CASE WHEN sum(column_data_compressed_bytes) <> 0
       THEN round_even(sum(column_data_uncompressed_bytes) / sum(column_data_compressed_bytes), 2) END AS compr_ratio,
  sum(rows) AS rows_cnt,
  CASE WHEN sum(rows) <> 0 THEN round_even(sum(column_data_uncompressed_bytes) / sum(rows), 2) END AS avg_row_size
FROM part_columns WHERE active = 1 AND database = 'weather' AND "table" LIKE 'observations%'
GROUP BY database, "table", "column" ORDER BY compressed_bytes DESC
"""

TIER_DISTRIBUTION_SQL = f"""
SELECT database, "table", disk_name, {readable('sum(data_compressed_bytes)')} AS total_size, count(*) AS parts_count,
  {readable('min(data_compressed_bytes)')} AS min_part_size, {readable('median(data_compressed_bytes)')} AS median_part_size,
  {readable('max(data_compressed_bytes)')} AS max_part_size
FROM table_parts GROUP BY database, "table", disk_name ORDER BY database, "table", disk_name
"""

_SERIES = "service, name, topic, \"partition\", consumergroup, replica"

TRAILING_MEANS = f"""
s AS (SELECT * FROM lag_samples WHERE value IS NOT NULL),
b AS (SELECT min(ts) AS lo, max(ts) AS hi FROM s),
t AS (
  SELECT t FROM (SELECT unnest(generate_series(date_trunc('minute', lo), hi, INTERVAL 1 MINUTE)) AS t, lo FROM b) WHERE t >= lo
),
means AS (
  SELECT {_SERIES}, t.t, avg(s.value) AS mean
  FROM t JOIN s ON s.ts > t.t - INTERVAL 10 MINUTE AND s.ts <= t.t
  GROUP BY ALL
)"""

LAG_SIGNAL_SQL = "WITH " + TRAILING_MEANS + """
SELECT consumergroup, t, max(mean) AS lag, max(mean) > 1000 AS above FROM means GROUP BY consumergroup, t
"""

LAG_BY_TOPIC_SQL = "WITH " + TRAILING_MEANS + """
SELECT topic, t, sum(mean) AS lag, sum(mean) > 1000 AS above FROM means GROUP BY topic, t
"""

DEDUPE_REPLICAS_SQL = """
WITH p AS (SELECT *, floor(epoch_us(ts) / 30000000) AS period FROM lag_samples),
e AS (SELECT period, arg_min(replica, struct_pack(t := ts, r := replica)) AS replica FROM p GROUP BY period)
SELECT service, name, topic, "partition", consumergroup, replica, ts, value FROM p SEMI JOIN e USING (period, replica)
"""

MESSAGES = r"""
parsed AS (
  SELECT file_name, line_no, line ->> '$.log' AS log, line ->> '$.stream' AS stream, line ->> '$.time' AS time_text
  FROM container_logs
  WHERE strlen(line) <= 10485760 AND coalesce(CASE WHEN json_valid(line) THEN
    json_type(line) = 'OBJECT' AND json_type(line, '$.log') = 'VARCHAR' AND json_type(line, '$.stream') = 'VARCHAR'
    AND json_type(line, '$.time') = 'VARCHAR' END, false)
),
numbered AS (
  SELECT *, coalesce(sum(CASE WHEN ends_with(log, chr(10)) THEN 1 ELSE 0 END) OVER (
    PARTITION BY file_name, stream ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS msg
  FROM parsed
),
messages AS (
  SELECT file_name, min(line_no) AS line_no, 'kube.' || replace(regexp_replace(file_name, '^/', ''), '/', '.') AS tag, stream,
    CAST(substr(regexp_replace(arg_min(time_text, line_no), 'Z$', ''), 1, 26) AS TIMESTAMP) AS time,
    regexp_replace(string_agg(log, '' ORDER BY line_no), '\n$', '') AS log
  FROM numbered GROUP BY file_name, stream, msg
)"""

READ_CONTAINER_LOGS_SQL = "WITH " + MESSAGES + "\nSELECT file_name, line_no, tag, stream, time, log FROM messages\n"

MASK_SENSITIVE_SQL = "WITH " + MESSAGES + r"""
SELECT file_name, line_no,
  regexp_replace(regexp_replace(regexp_replace(log,
    '[0-9]{4} *[0-9]{4} *[0-9]{4} *[0-9]{4}', 'xxxx xxxx xxxx xxxx', 'g'),
    '[0-9]{3}-*[0-9]{2}-*[0-9]{4}', 'xxx-xx-xxxx', 'g'),
    '[A-Za-z0-9+._-]+@[A-Za-z0-9+._-]+\.[A-Za-z]{2,}', 'user@email.tld', 'g') AS log
FROM messages
"""

REPORT_WEB_REQUESTS_SQL = "WITH " + MESSAGES.replace("container_logs", "edge_logs") + r""",
placed AS (
  SELECT *, regexp_extract(file_name, '^(?:.*/)?([^/_]+)_([^/_]+)_(.+)-[0-9a-f]{64}\.log$', ['pod_name', 'namespace', 'container_name']) AS pod
  FROM messages
),
web AS (
  SELECT pod.namespace AS namespace, pod.container_name AS container_name, date_trunc('hour', time) AS hour,
    regexp_extract(log, '\A([^ ]+) [^ ]+ [^ ]+ \[[^\]]*\] "[^"]+" ([1-9][0-9]{2}) ([0-9]+|-)(?: "[^"]*" "[^"]*")?\z', ['client', 'code', 'size']) AS line
  FROM placed SEMI JOIN edge_pods p ON p.namespace = pod.namespace AND p.pod_name = pod.pod_name AND p.container_name = pod.container_name
    AND map_extract(p.annotations, 'fluentbit.io/parser')[1] IN ('nginx', 'apache', 'apache2')
)
SELECT namespace, container_name, hour, coalesce(TRY_CAST(line.code AS INTEGER), 0) AS code, count(*) AS requests,
  count(DISTINCT nullif(line.client, '')) AS clients, coalesce(sum(TRY_CAST(line.size AS BIGINT)), 0)::BIGINT AS bytes
FROM web GROUP BY ALL
"""
