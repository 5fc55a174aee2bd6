WITH sides AS {train_and_test_values}, tails AS (
    SELECT *, ks_statistic * sqrt(n_reference * n_current / (n_reference + n_current)) AS scaled,
        (SELECT 2 * sum(pow(-1, k - 1) * exp(-2 * k * k * scaled * scaled))
         FROM range(1, 10000) terms(k)) AS tail
    FROM {distribution_gaps}
)
SELECT column_name, n_reference, n_current, ks_statistic,
    CASE WHEN scaled = 0 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
    coalesce(p_value < 0.05, false) AS drifted
FROM tails
