-- Each model of tested(model_name, reference_model, label, score, prediction) against the reference.
WITH sides AS (
    SELECT tested.*, compared AS column_name, score AS value, model_name != compared AS is_reference
    FROM (SELECT DISTINCT model_name AS compared FROM tested WHERE model_name != reference_model)
    JOIN tested ON model_name IN (compared, reference_model)
), contrasts AS (
    -- For a two-by-two table, chi-squared is the row count times the squared correlation.
    SELECT column_name, reference_model,
        count(*) * pow(corr(is_reference::INT, prediction), 2) AS of_predictions,
        count(*) * pow(corr(is_reference::INT, label), 2) AS of_labels
    FROM sides GROUP BY ALL
)
SELECT column_name AS model_name, reference_model, n_reference, n_current,
    ks_statistic AS score_ks, distance AS score_distance,
    if(isfinite(of_predictions), of_predictions, 0) AS prediction_chi2,
    if(isfinite(of_labels), of_labels, 0) AS label_chi2
FROM {distribution_gaps} JOIN contrasts USING (column_name)
