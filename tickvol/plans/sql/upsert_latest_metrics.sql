-- NaN is found by its text, as DuckDB would conclude from Parquet statistics that there is none.
SELECT DISTINCT ON (run_id, metric_key) run_id, metric_key,
    if(m.metric_value::VARCHAR LIKE '%nan', NULL, m.metric_value) AS metric_value, logged_at, step
FROM run_metrics m
ORDER BY logged_at DESC, step DESC, m.metric_value DESC
