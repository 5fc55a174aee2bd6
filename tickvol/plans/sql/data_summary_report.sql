WITH windowed AS (
    SELECT *, unnest(
        ['all', CASE split_name WHEN 'train' THEN 'reference' WHEN 'test' THEN 'current' END]
    ) AS window_name
    FROM {column_values}
)
SELECT window_name, column_name, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    count(value) AS n_values, n_rows - n_values AS n_missing,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM windowed
WHERE window_name IS NOT NULL
GROUP BY window_name, column_name
