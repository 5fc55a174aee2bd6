WITH ordered AS {ordered_rows}, scenarios AS (
    SELECT unnest([85, 90, 95]) AS threshold_percentile,
        unnest(quantile_cont(future_volatility, [0.85, 0.90, 0.95])) AS tau
    FROM ordered WHERE split_name = 'train'
), labelled AS (
    SELECT *, coalesce(future_volatility >= tau, false)::INT AS label
    FROM scenarios LEFT JOIN ordered ON true
)
SELECT threshold_percentile, tau,
    count(*) FILTER (split_name = 'train' AND label = 1) AS train_positives,
    count(*) FILTER (split_name = 'val' AND label = 1) AS val_positives,
    count(*) FILTER (split_name = 'test' AND label = 1) AS test_positives,
    avg(label) FILTER (split_name = 'train') AS train_ratio,
    avg(label) FILTER (split_name = 'val') AS val_ratio,
    avg(label) FILTER (split_name = 'test') AS test_ratio,
    val_positives > 0 AS can_eval_val, test_positives > 0 AS can_eval_test
FROM labelled
GROUP BY threshold_percentile, tau
