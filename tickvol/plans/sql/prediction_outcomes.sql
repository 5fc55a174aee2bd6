WITH source_ticks AS (FROM ticks)
SELECT * FROM {rated_predictions}
