"""DuckDB reference query for the response job, used to compute expected results in tests."""

from wickwatch.plans.requests_sql import PARSED_REQUESTS

FORECAST_RESPONSES = f"""
WITH {PARSED_REQUESTS},
newest AS (SELECT * FROM inputs QUALIFY pos = max(pos) OVER (PARTITION BY request_no, item_pos))
SELECT request_no, item_pos, h.series_id,
    list(
        struct_pack(timestamp := h.ts, open, high, low, close, volume := coalesce(volume, 0),
            amount := coalesce(amount, 0))
        ORDER BY step) AS prediction,
    count(*)::INT AS point_count, 'last' AS model_version, NULL::VARCHAR AS tokenizer_version
FROM horizons h JOIN newest USING (request_no, item_pos)
GROUP BY ALL"""
