"""DuckDB reference query that produces the expected results for the `next_token_model` tests."""

from wickwatch.plans.candles_sql import HISTORY

NEXT_TOKEN_MODEL = f"""
WITH {HISTORY},
cells AS (
    SELECT h.series_id, h.i, greatest(0, least(1023, 512 + round(5000 * ln(h.close / p.close))))::INT AS cell
    FROM history h JOIN history p ON p.series_id = h.series_id AND p.i = h.i - 1),
seen AS (
    SELECT 'fine' AS stage, cell // 32 AS given_token, cell % 32 AS next_token FROM cells
    UNION ALL
    SELECT 'coarse', p.cell // 32, c.cell // 32 FROM cells c
    JOIN cells p ON p.series_id = c.series_id AND p.i = c.i - 1)
SELECT *, count(*) AS observed, count(*) / sum(count(*)) OVER (PARTITION BY stage, given_token) AS probability
FROM seen GROUP BY stage, given_token, next_token"""
