WITH inputs AS (
    UNPIVOT (SELECT prediction_id, unnest(features) FROM {predictions})
    ON COLUMNS(* EXCLUDE (prediction_id)) INTO NAME input_name VALUE input_value
), present AS (
    SELECT prediction_id, string_agg(input_name, ',' ORDER BY input_name) AS input_names
    FROM inputs WHERE isfinite(input_value) GROUP BY prediction_id
), deliveries AS (
    SELECT prediction_id, count(*) AS n_copies FROM prediction_log GROUP BY prediction_id
)
SELECT prediction_id, n_copies, ts, product_id, prediction, score, probability, model_type,
    if(features IS NULL, NULL, coalesce(input_names, '')) AS feature_names,
    sum(n_copies) OVER ()::BIGINT AS total_messages, total_messages >= 10 AS ok,
    count(DISTINCT prediction) OVER () = 1 AS stuck
FROM {predictions} JOIN deliveries USING (prediction_id) LEFT JOIN present USING (prediction_id)
