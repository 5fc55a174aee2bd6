WITH sides AS (
    SELECT column_name, value, place <= 3 * n // 10 AS is_reference
    FROM {column_values} WHERE is_reference OR place > n - 3 * n // 10
    UNION ALL BY NAME FROM {column_names}
)
SELECT column_name, n_reference, n_current, drift_score, drifted,
    count(*) FILTER (drifted) OVER () >= 4 AS dataset_drift
FROM {distribution_gaps}
