WITH windowed AS (
    SELECT ts, unnest(['train_test', 'early_late']) AS comparison, unnest([
        CASE split_name WHEN 'train' THEN 'reference' WHEN 'test' THEN 'current' END,
        CASE WHEN place <= 3 * n // 10 THEN 'reference'
             WHEN place > n - 3 * n // 10 THEN 'current' END
    ]) AS window_name
    FROM {ordered_rows}
)
SELECT comparison, window_name, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM windowed
WHERE window_name IS NOT NULL
GROUP BY ALL
