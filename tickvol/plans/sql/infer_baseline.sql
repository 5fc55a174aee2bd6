SELECT row_id, ts, product_id, rule_fires::INT AS prediction,
    least(greatest(z, 0), 1) / 2 AS probability
FROM {newest_scores}
WHERE model_name = 'baseline'
