SELECT column_name, value, split_name = 'train' AS is_reference
FROM {column_values}
WHERE split_name != 'val'
UNION ALL BY NAME FROM {column_names}
