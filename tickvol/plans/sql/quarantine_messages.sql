WITH first_entries AS (FROM {ticker_entries} WHERE is_first)
SELECT message_id, received_at,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[[:space:]]*') THEN 'blank'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN is_first IS NULL THEN if(channel = 'ticker' AND NOT is_control, 'no_ticker', NULL)
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN NOT has_numbers THEN 'bad_number' END AS reason,
    payload
FROM {messages} LEFT JOIN first_entries USING (message_id)
WHERE reason IS NOT NULL
