WITH source_ticks AS (FROM ticks)
SELECT * EXCLUDE (sequence_num, place) FROM {tick_metrics}
