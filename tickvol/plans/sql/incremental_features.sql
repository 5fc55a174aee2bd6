WITH source_ticks AS (FROM ticks)
SELECT * EXCLUDE (sequence_num) FROM {tick_training_set}
