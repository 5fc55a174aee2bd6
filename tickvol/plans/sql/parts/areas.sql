-- Average precision and, by the rank-sum formula, ROC area of scored(grp, label, score).
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY grp ORDER BY score)
        + (count(*) OVER (PARTITION BY grp, score) - 1) / 2 AS midrank
    FROM scored
), sums AS (
    SELECT grp, count(*) AS n_rows, sum(label)::BIGINT AS p, sum(midrank * label) AS rank_sum
    FROM ranked GROUP BY grp
), precisions AS (
    SELECT grp, sum(gained * "precision") AS total FROM {curve} GROUP BY grp
)
SELECT grp, n_rows, p AS n_positive, if(p IN (0, n_rows), 0, total / p) AS pr_auc,
    (rank_sum - p * (p + 1) / 2) / nullif(p * (n_rows - p), 0) AS roc_auc
FROM sums JOIN precisions USING (grp)
