WITH scored AS (
    SELECT *, model_name AS grp, prediction = 1 AS flagged FROM {stored_model_scores}
), decided AS (FROM scored)
SELECT grp AS model_name, * EXCLUDE (grp, n_rows, n_positive)
FROM {confusion} JOIN {areas} USING (grp)
