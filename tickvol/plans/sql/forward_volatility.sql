SELECT *, ts + INTERVAL 60 SECOND <= (SELECT max(ts) FROM ticks) AS label_complete
FROM {incremental_features}
