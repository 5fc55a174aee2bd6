WITH source_ticks AS {punctual_ticks}
SELECT rated.*
FROM {rated_predictions} rated JOIN {predictions} USING (prediction_id)
WHERE ts <= feature_ts + INTERVAL 60 SECOND
