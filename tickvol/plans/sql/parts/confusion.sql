-- Confusion counts and rates of each group of the relation decided(grp, label, flagged).
SELECT grp,
    count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
    count(*) FILTER (NOT flagged AND label = 0) AS tn,
    count(*) FILTER (NOT flagged AND label = 1) AS fn,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM decided
GROUP BY grp
