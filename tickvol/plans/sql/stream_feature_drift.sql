WITH inputs AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS period, features.* FROM {predictions}
), observed AS (
    FROM (UNPIVOT inputs ON COLUMNS(* EXCLUDE (period)) INTO NAME column_name VALUE value)
    WHERE isfinite(value)
)
SELECT period AS hour_start, column_name AS feature_name, n_values, sum(psi_term) AS psi
FROM {decile_shares}
GROUP BY ALL
