WITH sides AS {train_and_test_values}
SELECT column_name, reference_mean, current_mean,
    (current_mean - reference_mean) * if(reference_mean = 0, 1, 100 / abs(reference_mean))
        AS mean_change,
    drift_score, drifted, coalesce(drift_score > 0.3, false) AS retrain,
    count(*) FILTER (drifted) OVER ()::INT AS n_drifted, n_drifted / 8 AS drift_share,
    drift_share >= 0.5 AS dataset_drift
FROM {distribution_gaps}
