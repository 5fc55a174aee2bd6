-- The threshold of each group of scored(grp, label, score) under every objective.
WITH candidates AS (
    SELECT *, 2 * ("precision" * recall) / ("precision" + recall + 1e-8) AS f FROM {curve}
)
SELECT grp, unnest(['f1', 'f1_precision', 'f1_recall', 'middle']) AS objective,
    unnest(if(max(tp) = 0 OR max(fp) = 0, [0.5, 0.5, 0.5, 0.5], [
        first(threshold ORDER BY f DESC, threshold),
        first(threshold ORDER BY f * (1 + "precision") DESC, threshold),
        first(threshold ORDER BY f * (1 + recall) DESC, threshold),
        list(threshold ORDER BY threshold)[count(*) // 2 + 1]
    ])) AS threshold,
    max(tp) > 0 AS has_positive
FROM candidates
GROUP BY grp
