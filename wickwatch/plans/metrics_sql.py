"""DuckDB reference queries that the tests use to verify the metric jobs."""

POINTS = """
points AS (
    SELECT instance_id, service, name,
        array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(labels))], ',') AS label_text,
        ts, any_value(labels) AS labels, max(value) AS value
    FROM metric_samples WHERE isfinite(value) GROUP BY ALL)"""

# Assign each sample to every sliding window that contains it before comparing consecutive samples.
WINDOWS = """
{name} AS (
    SELECT instance_id, service, name, label_text, tick AS ts, any_value(labels) AS labels,
        sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS increase,
        count(*) FILTER (value < previous) AS resets, count(*) AS points, max(value) AS max_value,
        avg(value) AS avg_value, arg_max(value, p.ts) AS latest, max(p.ts) AS sampled_at
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY instance_id, name, label_text, tick ORDER BY ts) AS previous
        FROM (
            SELECT *, unnest(range(time_bucket(INTERVAL 30 SECOND, ts), ts + INTERVAL {minutes} MINUTE,
                INTERVAL 30 SECOND)) AS tick
            FROM points)
        WHERE tick >= ts) p
    GROUP BY ALL)"""

FIVE_MINUTES = f"{POINTS}, {WINDOWS.format(name='windows', minutes=5)}"

# Compute histogram quantiles from `windows`, with buckets summed per `owner`.
QUANTILES = """
buckets AS (
    SELECT {owner}, name, coalesce(labels['route'], labels['endpoint']) AS route, ts, labels['le']::DOUBLE AS le,
        sum(increase) AS increase
    FROM windows WHERE suffix(name, '_bucket') AND increase IS NOT NULL GROUP BY ALL),
raised AS (
    SELECT *, max(increase) OVER (h ORDER BY le) AS up_to, lag(le, 1, 0) OVER (h ORDER BY le) AS lower,
        coalesce(max(increase) OVER (h ORDER BY le ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below,
        max(increase) OVER h AS total
    FROM buckets WINDOW h AS (PARTITION BY {owner}, name, route, ts)
    QUALIFY total > 0 AND isinf(max(le) OVER h) AND isfinite(min(le) OVER h)),
quantiles AS (
    SELECT {owner}, name, route, ts, total, level,
        arg_min(CASE WHEN isinf(le) THEN lower ELSE lower + (le - lower) * (q * total - below) / (up_to - below) END,
            le) AS value
    FROM (SELECT *, unnest(['p50', 'p95', 'p99']) AS level, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q FROM raised)
    WHERE up_to >= q * total GROUP BY ALL)"""

SCRAPE_INGEST = r"""
WITH lines AS (
    SELECT scrape_id, instance_id, scraped_at AS ts, http_status = 200 AND body IS NOT NULL AS answered,
        generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT DISTINCT *, string_split(coalesce(body, ''), chr(10)) AS parts FROM scrapes)),
judged AS (
    SELECT *, regexp_extract(line, '^\w+') AS name,
        regexp_full_match(
            line,
            '\w+(\{(\w+="([^"\\]|\\[\\"n])*"(,\w+="([^"\\]|\\[\\"n])*")*)?\})? '
                || '([+-]?\d+(\.\d*)?([eE][+-]?\d+)?|NaN|[+-]Inf)') AS is_sample,
        coalesce(answered, false)
            AND bool_and(is_sample OR line = '' OR line ^@ '#') OVER (PARTITION BY scrape_id) AS good
    FROM lines),
samples AS (SELECT * FROM judged WHERE good AND is_sample AND NOT (name ^@ 'process_' OR name ^@ 'python_')),
pairs AS (
    SELECT scrape_id, line_no, key, array_to_string(
        [CASE piece WHEN '\n' THEN chr(10) ELSE piece[-1] END FOR piece IN regexp_extract_all(text, '\\?.')], '')
            AS text
    FROM (
        SELECT *, unnest(regexp_extract_all(line, '(\w+)="((?:[^"\\]|\\.)*)"', 1)) AS key,
            unnest(regexp_extract_all(line, '(\w+)="((?:[^"\\]|\\.)*)"', 2)) AS text
        FROM samples)
    WHERE NOT (key = 'team' AND name ^@ 'api_')
    UNION ALL SELECT scrape_id, line_no, 'team', 'ml-platform' FROM samples WHERE name ^@ 'api_')
SELECT scrape_id, line_no, instance_id, ts, name,
    coalesce(string_agg(key || '=' || text, ',' ORDER BY key), '') AS labels,
    string_split(line, ' ')[-1]::DOUBLE AS value
FROM samples LEFT JOIN pairs USING (scrape_id, line_no) GROUP BY ALL
UNION ALL SELECT scrape_id, 0, instance_id, ts, 'up', '', good::DOUBLE FROM judged WHERE line_no = 1"""

SCRAPE_HEALTH = f"""
SELECT instance_id, scraped_at::DATE AS report_date, count(*) AS scrapes, count(*) FILTER (up) AS good,
    count(*) - count(http_status) AS no_answer, count(*) FILTER (http_status <> 200) AS http_error,
    count(*) FILTER (http_status = 200 AND body IS NULL) AS no_body,
    count(body) FILTER (http_status = 200 AND NOT up) AS unreadable_line,
    count(*) FILTER (duration_ms >= 10000) AS timed_out, avg(duration_ms) AS mean_duration_ms,
    max(duration_ms) AS max_duration_ms
FROM (SELECT DISTINCT * FROM scrapes)
JOIN (SELECT scrape_id, value = 1 AS up FROM ({SCRAPE_INGEST}) WHERE line_no = 0) USING (scrape_id)
GROUP BY ALL"""

COUNTER_RATES = f"""
WITH {FIVE_MINUTES}
SELECT instance_id, name, label_text AS labels, ts, increase, increase / 300 AS rate, resets::INT AS resets
FROM windows WHERE suffix(name, '_total') AND points >= 2"""

FAILURE_RATIOS = f"""
WITH {FIVE_MINUTES}
SELECT service, coalesce(labels['route'], labels['endpoint']) AS route, ts,
    sum(increase) FILTER (name = 'api_requests_total') AS requests,
    coalesce(sum(increase) FILTER (labels['status'] = 'success'), 0) / nullif(requests, 0) AS success_ratio,
    coalesce(sum(increase) FILTER (labels['status'] = 'error'), 0) / nullif(requests, 0) AS error_ratio,
    coalesce(sum(increase) FILTER (name = 'api_timeouts_total'), 0) / nullif(requests, 0) AS timeout_ratio
FROM windows GROUP BY service, route, ts HAVING requests IS NOT NULL"""

HISTOGRAM_QUANTILES = f"""
WITH {FIVE_MINUTES}, {QUANTILES.format(owner="instance_id")}
SELECT instance_id, name[:-8] AS metric, route, ts, total, max(value) FILTER (level = 'p50') AS p50,
    max(value) FILTER (level = 'p95') AS p95, max(value) FILTER (level = 'p99') AS p99
FROM quantiles GROUP BY ALL"""

HISTOGRAM_MEANS = f"""
WITH {FIVE_MINUTES}
SELECT s.service, s.name[:-5] AS metric, coalesce(s.labels['route'], s.labels['endpoint']) AS route, s.ts,
    sum(c.increase) AS observations, sum(s.increase) / nullif(sum(c.increase), 0) AS mean_value
FROM windows s
JOIN windows c ON c.instance_id = s.instance_id AND c.label_text = s.label_text AND c.ts = s.ts
    AND c.name = s.name[:-5] || '_count'
WHERE suffix(s.name, '_sum') AND s.points >= 2 AND c.points >= 2 GROUP BY ALL"""

INSTANT_VALUES = f"""
WITH {FIVE_MINUTES}
SELECT CASE
        WHEN name = 'api_requests_total' AND w.labels['status'] = 'error' THEN 'errors'
        WHEN name = 'api_security_events_total' AND w.labels['event'] = 'unauthorized' THEN 'intruders'
        WHEN name = 'container_memory_usage_bytes'
            AND w.labels['name'] LIKE '%forecast-api%' THEN 'api_memory' END AS selector,
    instance_id, label_text AS labels, ts, latest AS value, sampled_at
FROM windows w WHERE selector IS NOT NULL"""

GAUGE_WINDOWS = f"""
WITH {FIVE_MINUTES}
SELECT instance_id, ts, points, max_value, avg_value, latest AS latest_value FROM windows
WHERE name = 'api_concurrent_requests'"""

TOP_RATE_LIMITED = f"""
WITH {POINTS}, {WINDOWS.format(name="windows", minutes=10)},
hits AS (
    SELECT service, ts, labels['container'] AS container, sum(increase) AS hits
    FROM windows WHERE name = 'api_rate_limit_hits_total' AND points >= 2 GROUP BY ALL)
SELECT service, ts, row_number() OVER (PARTITION BY service, ts ORDER BY hits DESC, container)::INT AS place, container,
    hits / 600 AS rate
FROM hits QUALIFY place <= 5"""

LABEL_VALUES = """
SELECT name, entry.key AS label_key, entry.value AS label_value,
    count(DISTINCT (instance_id, list_sort(map_entries(labels)))) AS series, count(DISTINCT instance_id) AS instances,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT *, unnest(map_entries(labels)) AS entry FROM metric_samples) GROUP BY ALL"""
