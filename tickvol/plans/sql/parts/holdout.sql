-- The usable holdout scores, with the group key grp that the ranking parts expect.
SELECT * REPLACE ((label = 1)::INT AS label), struct_pack(model_name, split_name) AS grp
FROM holdout_scores
WHERE isfinite(score)
