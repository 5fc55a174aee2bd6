WITH source_ticks AS {punctual_ticks}
SELECT * EXCLUDE (sequence_num) FROM {tick_features}
