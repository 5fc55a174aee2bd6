WITH inputs AS (SELECT *, row_id AS id FROM {labelled_rows} WHERE split_name = 'test')
SELECT row_id, model_name, label, probability AS score,
    if(model_name = 'baseline', rule_fires, probability >= coalesce(optimal_threshold, 0.5))::INT
        AS prediction
FROM {stored_scores}
