WITH inputs AS (
    SELECT *, coalesce(value, 0) AS x
    FROM {column_values} JOIN {time_split_labels} USING (row_id, split_name)
)
SELECT column_name AS feature_name,
    count(*) FILTER (split_name = 'test' AND value IS NULL) AS test_missing,
    avg(x) FILTER (split_name = 'train') AS train_mean,
    avg(x) FILTER (split_name = 'test') AS test_mean,
    stddev_samp(x) FILTER (split_name = 'train') AS train_std,
    stddev_samp(x) FILTER (split_name = 'test') AS test_std,
    nullif(corr(x, label) FILTER (split_name = 'test'), 'NaN'::DOUBLE) AS label_correlation,
    row_number() OVER (ORDER BY label_correlation DESC NULLS LAST, column_name)::INT
        AS correlation_rank
FROM {column_names} LEFT JOIN inputs USING (column_name)
WHERE column_name != 'future_volatility'
GROUP BY column_name
