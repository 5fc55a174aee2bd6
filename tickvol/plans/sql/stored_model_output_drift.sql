WITH tested AS (
    SELECT *,
        first(model_name ORDER BY model_name != 'baseline', model_name) OVER () AS reference_model
    FROM {stored_model_scores}
)
SELECT * FROM {output_contrasts}
