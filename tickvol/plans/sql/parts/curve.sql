-- The precision-recall curve of each group of the relation scored(grp, label, score).
SELECT grp, score AS threshold, sum(label) AS gained,
    sum(sum(label)) OVER from_top::BIGINT AS tp, sum(sum(1 - label)) OVER from_top::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    coalesce(tp / nullif(sum(sum(label)) OVER (PARTITION BY grp), 0), 0) AS recall
FROM scored
GROUP BY grp, score
WINDOW from_top AS (PARTITION BY grp ORDER BY score DESC)
