"""Reference DuckDB SQL queries used by the tests to verify the benchmark jobs."""

_RUNS = """
runs AS (SELECT *, CASE WHEN status = 'success' AND elapsed_time > 0 THEN elapsed_time END AS seconds
    FROM bench_runs)"""

BENCH_REPORT = f"""
WITH {_RUNS}
SELECT suite_id, device, call_mode, coalesce(setup, 'all') AS config, count(*) AS runs,
    count(*) FILTER (status = 'failed') AS failed, count(seconds) AS timed, avg(seconds) AS mean_elapsed,
    min(seconds) AS min_elapsed, max(seconds) AS max_elapsed, avg(seconds / pred_length) AS mean_time_per_point,
    avg(pred_length / seconds) AS mean_throughput
FROM (SELECT *, concat_ws('x', input_length, pred_length, sample_count) AS setup FROM runs)
GROUP BY suite_id, device, call_mode, ROLLUP (setup)"""

BENCH_GRID_COVERAGE = f"""
WITH {_RUNS},
cells AS (
    SELECT suite_id, device, unnest([50, 50, 50, 50, 100, 100, 100, 100]) AS input_length,
        unnest([5, 5, 10, 10, 5, 5, 10, 10]) AS pred_length, unnest([1, 3, 1, 3, 1, 3, 1, 3]) AS sample_count
    FROM runs GROUP BY suite_id, device)
SELECT suite_id, device, input_length, pred_length, sample_count, count(run_id) AS runs, min(seconds) AS best_elapsed,
    CASE WHEN count(seconds) > 0 THEN 'measured' WHEN count(run_id) > 0 THEN 'failed' ELSE 'missing' END AS state
FROM cells
LEFT JOIN (SELECT * FROM runs WHERE call_mode = 'service')
    USING (suite_id, device, input_length, pred_length, sample_count)
GROUP BY ALL"""

BENCH_DEVICE_SPEEDUP = f"""
WITH {_RUNS},
means AS (
    SELECT suite_id, device, call_mode, input_length, pred_length, sample_count, avg(seconds) AS device_seconds
    FROM runs WHERE seconds IS NOT NULL GROUP BY ALL)
SELECT d.*, d.pred_length / d.device_seconds AS throughput, c.device_seconds AS cpu_seconds,
    c.device_seconds / d.device_seconds AS speedup,
    CASE WHEN round(speedup, 6) > 5 THEN 'strong' WHEN round(speedup, 6) > 2 THEN 'clear'
        WHEN speedup > 0 THEN 'limited' END AS verdict
FROM means d
LEFT JOIN (SELECT * FROM means WHERE device = 'cpu') c
    USING (suite_id, call_mode, input_length, pred_length, sample_count)
WHERE d.device <> 'cpu'"""

BENCH_SERVICE_OVERHEAD = f"""
WITH {_RUNS},
modes AS (
    SELECT suite_id, device, input_length, pred_length, sample_count, unnest([1, 10, 100]) AS calls,
        avg(seconds) FILTER (call_mode = 'direct') AS direct_seconds,
        avg(seconds) FILTER (call_mode = 'service') AS service_seconds,
        coalesce(avg(model_load_time), 60) AS loading
    FROM runs WHERE seconds IS NOT NULL GROUP BY suite_id, device, input_length, pred_length, sample_count)
SELECT * EXCLUDE (loading), 100 * (service_seconds / direct_seconds - 1) AS overhead_percent,
    1 - direct_seconds / service_seconds AS overhead_share, calls * (loading + direct_seconds) AS reload_total,
    loading + calls * service_seconds AS preload_total
FROM modes WHERE direct_seconds IS NOT NULL AND service_seconds IS NOT NULL"""

BENCH_COST_FIT = f"""
WITH {_RUNS}
SELECT suite_id, device, count(*) AS runs, regr_slope(seconds, units) AS seconds_per_unit,
    regr_intercept(seconds, units) AS fixed_seconds,
    CASE WHEN min(seconds) < max(seconds) THEN regr_r2(seconds, units) END AS r_squared,
    fixed_seconds + 62400 * seconds_per_unit AS default_seconds
FROM (SELECT *, (input_length::DOUBLE + pred_length) * pred_length * sample_count AS units FROM runs)
WHERE seconds IS NOT NULL AND call_mode = 'service' GROUP BY suite_id, device HAVING count(DISTINCT units) >= 2"""
