WITH inputs AS (
    SELECT *, row_id AS id FROM feature_rows
    WHERE isinf(COLUMNS(* EXCLUDE (row_id, ts, product_id, midprice, future_volatility))) IS NOT TRUE
)
SELECT row_id, ts AS feature_ts, product_id, (probability >= 0.5)::INT AS prediction,
    probability AS score, probability, model_name AS model_type
FROM {stored_scores}
WHERE model_name = 'boosted'
