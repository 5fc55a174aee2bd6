SELECT strategy, split_name, tau,
    count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    avg(label) AS positive_ratio, n_negative / nullif(n_positive, 0) AS imbalance_ratio,
    n_positive > 0 AND n_negative > 0 AS both_classes
FROM (
    SELECT 'temporal' AS strategy, * FROM {time_split_labels}
    UNION ALL SELECT 'stratified_temporal', * FROM {stratified_split}
)
GROUP BY strategy, split_name, tau
