WITH tested AS (
    SELECT *, (score >= 0.5)::INT AS prediction,
        first(model_name ORDER BY model_name != 'logistic', model_name) OVER () AS reference_model
    FROM {holdout} WHERE split_name = 'test'
)
SELECT * FROM {output_contrasts}
