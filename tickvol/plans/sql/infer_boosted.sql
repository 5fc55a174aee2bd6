SELECT row_id, ts, product_id, (probability >= 0.5)::INT AS prediction, probability
FROM {newest_scores}
WHERE model_name = 'boosted'
