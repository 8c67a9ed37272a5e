"""DuckDB reference queries that produce the expected results for the request job tests."""

# Parse each request body into rows and collect its violations. A request is valid if it has none.
PARSED_REQUESTS = r"""
documents AS (
    SELECT DISTINCT request_no, service, route, sent_at, route = '/v1/predict/batch' AS batch,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM forecast_requests),
bodies AS (
    SELECT * EXCLUDE (doc), CASE
        WHEN json_type(doc) = 'OBJECT' AND NOT batch THEN [doc]
        WHEN batch AND json_type(doc, '$.items') = 'ARRAY' THEN json_extract(doc, '$.items[*]') END AS item_list
    FROM documents),
items AS (
    SELECT request_no, batch, (generate_subscripts(item_list, 1) - 1)::INT AS item_pos, unnest(item_list) AS item
    FROM bodies),
objects AS (SELECT *, item ->> 'series_id' AS series_id FROM items WHERE json_type(item) = 'OBJECT'),
lists AS (
    SELECT request_no, item_pos, field, item -> field AS list, CASE
        WHEN coalesce(json_type(list), 'NULL') = 'NULL' THEN 'required'
        WHEN json_type(list) <> 'ARRAY' THEN 'type'
        WHEN json_array_length(list) = 0 OR json_array_length(list) > longest THEN 'size' END AS rule
    FROM (
        SELECT *, unnest(['candles', 'timestamps', 'prediction_timestamps']) AS field,
            unnest([2048, NULL, 512]) AS longest
        FROM objects)),
entries AS (
    SELECT request_no, item_pos, field, (generate_subscripts(elements, 1) - 1)::INT AS idx, unnest(elements) AS entry
    FROM (SELECT *, json_extract(list, '$[*]') AS elements FROM lists WHERE rule IS NULL)),
times AS (
    SELECT request_no, item_pos, field, idx, CASE
        WHEN regexp_full_match(entry ->> '$', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_replace(entry ->> '$', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
    FROM entries WHERE field <> 'candles'),
numbers AS (
    SELECT request_no, item_pos, idx, name, entry ->> name AS text,
        CASE WHEN json_exists(entry, name) THEN try_cast(text AS DOUBLE) ELSE 0 END AS number, CASE
        WHEN text IS NULL THEN CASE WHEN name NOT IN ('volume', 'amount') THEN 'required' END
        WHEN number IS NULL THEN 'type'
        WHEN isnan(number) OR number < 0 OR (number = 0 AND name NOT IN ('volume', 'amount')) THEN 'range' END AS rule
    FROM (
        SELECT *, unnest(['open', 'high', 'low', 'close', 'volume', 'amount']) AS name
        FROM entries WHERE field = 'candles' AND json_type(entry) = 'OBJECT')),
bars AS (
    SELECT request_no, item_pos, idx,
        max(number) FILTER (name = 'open') AS open, max(number) FILTER (name = 'high') AS high,
        max(number) FILTER (name = 'low') AS low, max(number) FILTER (name = 'close') AS close,
        max(number) FILTER (name = 'volume') AS volume, max(number) FILTER (name = 'amount') AS amount
    FROM numbers GROUP BY ALL HAVING count(rule) = 0),
overrides AS (
    SELECT request_no, item_pos, name, coalesce(json_type(given), 'NULL') <> 'NULL' AS overridden,
        CASE WHEN overridden THEN try_cast(given ->> name AS DOUBLE) ELSE standard END AS number, CASE
        WHEN json_type(given) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN NOT json_exists(given, name) THEN 'required'
        WHEN (given ->> name) IS NULL THEN NULL
        WHEN number IS NULL THEN 'type'
        WHEN name NOT IN ('temperature', 'top_p') AND NOT (isfinite(number) AND number = floor(number))
            THEN 'type' END AS rule
    FROM (
        SELECT *, item -> 'overrides' AS given, unnest([120, 1, 0, 0.9, 1]::DOUBLE[]) AS standard,
            unnest(['pred_len', 'temperature', 'top_k', 'top_p', 'sample_count']) AS name
        FROM objects)),
field_faults AS (
    SELECT request_no, item_pos, 'type' AS rule, 'items' AS field, NULL::INT AS idx
    FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_no, item_pos, CASE WHEN series_id IS NULL THEN 'required' ELSE 'type' END, 'series_id', NULL
    FROM objects WHERE CASE WHEN series_id IS NULL THEN batch ELSE json_type(item, 'series_id') <> 'VARCHAR' END
    UNION ALL
    SELECT request_no, item_pos, 'type', 'overrides', NULL
    FROM objects WHERE json_type(item, 'overrides') NOT IN ('NULL', 'OBJECT')
    UNION ALL SELECT request_no, item_pos, rule, name, NULL FROM overrides WHERE rule IS NOT NULL
    UNION ALL SELECT request_no, item_pos, rule, field, NULL FROM lists WHERE rule IS NOT NULL
    UNION ALL SELECT request_no, item_pos, 'type', field, idx FROM times WHERE ts IS NULL
    UNION ALL SELECT request_no, item_pos, rule, name, idx FROM numbers WHERE rule IS NOT NULL
    UNION ALL
    SELECT request_no, item_pos, 'type', field, idx
    FROM entries WHERE field = 'candles' AND json_type(entry) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_no, item_pos, 'ohlc', CASE WHEN low > least(open, close) THEN 'low' ELSE 'high' END, idx
    FROM bars WHERE low > least(open, close) OR high < greatest(open, close)),
series_faults AS (
    SELECT request_no, item_pos, 1 AS rank, 'length' AS rule, 'timestamps' AS field, NULL::INT AS idx
    FROM objects WHERE json_array_length(item, 'candles') <> json_array_length(item, 'timestamps')
    UNION ALL
    SELECT request_no, item_pos, CASE field WHEN 'timestamps' THEN 2 ELSE 3 END, 'order', field, idx
    FROM times QUALIFY ts <= lag(ts) OVER (PARTITION BY request_no, item_pos, field ORDER BY idx)
    UNION ALL
    SELECT request_no, item_pos, 4, 'overlap', 'prediction_timestamps', 0
    FROM times GROUP BY request_no, item_pos
    HAVING min(ts) FILTER (field = 'prediction_timestamps') <= max(ts) FILTER (field = 'timestamps')),
violations AS (
    SELECT * FROM field_faults
    UNION ALL SELECT request_no, NULL, 'malformed', NULL, NULL FROM bodies WHERE item_list IS NULL
    UNION ALL
    SELECT request_no, item_pos, rule, field, idx FROM series_faults ANTI JOIN field_faults USING (request_no, item_pos)
    QUALIFY row_number() OVER (PARTITION BY request_no, item_pos ORDER BY rank, idx) = 1),
verdicts AS (
    SELECT request_no, service, route, sent_at, len(item_list)::INT AS item_count,
        CASE WHEN item_list IS NOT NULL THEN coalesce(bad, 0)::INT END AS bad_items, CASE
        WHEN item_list IS NULL THEN 'malformed' WHEN bad > 0 THEN 'invalid' WHEN item_count = 0 THEN 'empty_batch'
        WHEN first_unequal IS NOT NULL THEN 'mixed_parameters' ELSE 'accepted' END AS outcome,
        CASE WHEN outcome = 'mixed_parameters' THEN first_unequal END AS differing
    FROM bodies
    LEFT JOIN (SELECT request_no, count(DISTINCT item_pos) AS bad FROM violations GROUP BY ALL) USING (request_no)
    LEFT JOIN (
        SELECT request_no,
            arg_min(name, list_position(['pred_len', 'temperature', 'top_k', 'top_p', 'sample_count'], name))
                AS first_unequal
        FROM (SELECT request_no, name FROM overrides GROUP BY ALL HAVING count(DISTINCT [number]) > 1)
        GROUP BY ALL) USING (request_no)),
accepted AS (
    SELECT request_no, item_pos, series_id FROM objects JOIN verdicts USING (request_no) WHERE outcome = 'accepted'),
inputs AS (
    SELECT request_no, item_pos, idx AS pos, series_id, ts, open, high, low, close, volume, amount
    FROM accepted JOIN bars USING (request_no, item_pos) JOIN times USING (request_no, item_pos, idx)
    WHERE field = 'timestamps'),
horizons AS (
    SELECT request_no, item_pos, idx + 1 AS step, series_id, ts
    FROM accepted JOIN times USING (request_no, item_pos) WHERE field = 'prediction_timestamps')"""

# Replay requests with identical input in arrival order. Requires WITH RECURSIVE.
CACHE_REPLAY = f"""{PARSED_REQUESTS},
arrivals AS (
    SELECT request_no, service, route, sent_at,
        dense_rank() OVER (ORDER BY service, route, candles, horizon, parameters) AS input,
        row_number() OVER (PARTITION BY service, route, candles, horizon, parameters ORDER BY sent_at, request_no)
            AS turn
    FROM verdicts
    JOIN (
        SELECT request_no,
            list((item_pos, ts, open, high, low, close, volume, amount) ORDER BY item_pos, pos)::VARCHAR AS candles
        FROM inputs GROUP BY ALL) USING (request_no)
    JOIN (
        SELECT request_no, list((item_pos, ts) ORDER BY item_pos, step)::VARCHAR AS horizon
        FROM horizons GROUP BY ALL) USING (request_no)
    JOIN (
        SELECT request_no, list(number ORDER BY item_pos, name)::VARCHAR AS parameters
        FROM overrides GROUP BY ALL) USING (request_no)),
served AS (
    SELECT *, request_no AS served_by, sent_at AS served_at FROM arrivals WHERE turn = 1
    UNION ALL
    SELECT a.*,
        CASE WHEN a.sent_at < s.served_at + INTERVAL 10 MINUTE THEN s.served_by ELSE a.request_no END,
        CASE WHEN a.sent_at < s.served_at + INTERVAL 10 MINUTE THEN s.served_at ELSE a.sent_at END
    FROM served s JOIN arrivals a ON a.input = s.input AND a.turn = s.turn + 1)"""

REQUEST_VIOLATIONS = f"WITH {PARSED_REQUESTS} SELECT * FROM violations"

REQUEST_QUARANTINE = f"""
WITH {PARSED_REQUESTS}
SELECT request_no, outcome,
    CASE WHEN outcome = 'accepted' THEN 200
        WHEN outcome IN ('malformed', 'invalid') THEN 422 ELSE 500 END AS status_code,
    item_count, bad_items, differing
FROM verdicts"""

REQUEST_CANDLE_ROWS = f"WITH {PARSED_REQUESTS} SELECT * FROM inputs"

RESOLVED_PARAMETERS = f"""
WITH {PARSED_REQUESTS},
resolved AS (
    SELECT request_no, item_pos, overridden,
        max(number) FILTER (name = 'pred_len')::INT AS pred_len,
        max(number) FILTER (name = 'temperature') AS temperature,
        max(number) FILTER (name = 'top_k')::INT AS top_k, max(number) FILTER (name = 'top_p') AS top_p,
        max(number) FILTER (name = 'sample_count')::INT AS sample_count
    FROM overrides ANTI JOIN violations USING (request_no) GROUP BY ALL)
SELECT resolved.*, json_array_length(item, 'prediction_timestamps')::INT AS horizon_len,
    pred_len IS DISTINCT FROM horizon_len AS pred_len_mismatch,
    (json_array_length(item, 'candles')::BIGINT + horizon_len) * horizon_len * sample_count AS work_units
FROM resolved JOIN objects USING (request_no, item_pos)"""

REQUEST_INPUT_SUMMARY = f"""
WITH {PARSED_REQUESTS}
SELECT request_no, item_pos, series_id, count(*)::INT AS input_rows, greatest(count(*) - 512, 0)::INT AS unused_rows,
    min(ts) AS first_ts, max(ts) AS last_ts, horizon_end, min(close) AS min_close, max(close) AS max_close
FROM inputs
JOIN (SELECT request_no, item_pos, max(ts) AS horizon_end FROM horizons GROUP BY ALL) USING (request_no, item_pos)
GROUP BY ALL"""

REQUEST_CACHE_HITS = f"""
WITH RECURSIVE {CACHE_REPLAY}
SELECT request_no, served_by <> request_no AS cache_hit, served_by, epoch(sent_at - served_at) AS age_seconds
FROM served"""
