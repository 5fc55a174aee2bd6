WITH inputs AS (SELECT *, row_id AS id FROM {ordered_rows} WHERE place > n - (n - 1) // 5)
FROM {stored_scores}
