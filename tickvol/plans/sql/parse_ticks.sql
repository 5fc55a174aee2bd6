SELECT * EXCLUDE (event_no, ticker_no, has_numbers, is_first)
FROM {ticker_entries}
WHERE is_first AND ts IS NOT NULL AND has_numbers
