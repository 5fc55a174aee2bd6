SELECT DISTINCT ON (prediction_id) * FROM prediction_log
