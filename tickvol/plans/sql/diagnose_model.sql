WITH inputs AS (
    SELECT *, row_id AS id FROM {labelled_rows} WHERE split_name != 'val'
), scored AS (
    SELECT split_name AS grp, label, probability AS score
    FROM {stored_scores} WHERE model_name = 'logistic'
)
SELECT grp AS split_name, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    count(*) FILTER (score >= 0.5) AS n_flagged,
    min(score) AS min_probability, max(score) AS max_probability, avg(score) AS mean_probability,
    median(score) AS median_probability, stddev_pop(score) AS std_probability,
    threshold AS best_threshold,
    2 * count(*) FILTER (label = 1 AND score >= threshold)
        / greatest(n_positive + count(*) FILTER (score >= threshold), 1) AS f1_best,
    2 * count(*) FILTER (label = 1 AND score >= 0.5) / greatest(n_positive + n_flagged, 1) AS f1_half
FROM scored JOIN {best_thresholds} USING (grp)
WHERE objective = 'f1'
GROUP BY grp, threshold
