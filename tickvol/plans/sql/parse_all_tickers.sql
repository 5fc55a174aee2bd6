SELECT * EXCLUDE (has_numbers, is_first)
FROM {ticker_entries}
WHERE ts IS NOT NULL AND has_numbers
