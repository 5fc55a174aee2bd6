-- Every entry of type ticker on the ticker channel; unreadable times and numbers are null.
WITH events AS (
    SELECT *, unnest(json_extract(doc, '$.events[*]')) AS event,
        generate_subscripts(json_extract(doc, '$.events[*]'), 1) - 1 AS event_no
    FROM {messages} WHERE channel = 'ticker'
), entries AS (
    SELECT *, unnest(json_extract(event, '$.tickers[*]')) AS entry,
        generate_subscripts(json_extract(event, '$.tickers[*]'), 1) - 1 AS ticker_no,
        coalesce(doc ->> '$.timestamp', '') AS stated
    FROM events
), typed AS (
    SELECT *, list_transform(
        ['$.price', '$.best_bid', '$.best_ask', '$.best_bid_quantity', '$.best_ask_quantity'],
        lambda path: if(json_exists(entry, path), try_cast(entry ->> path AS DOUBLE), 0)
    ) AS numbers
    FROM entries WHERE (entry ->> '$.type') = 'ticker'
)
SELECT message_id, event_no::INT AS event_no, ticker_no::INT AS ticker_no,
    if(stated = '', received_at, try_cast(stated AS TIMESTAMPTZ)) AS ts,
    coalesce(entry ->> '$.product_id', '') AS product_id,
    numbers[1] AS price, numbers[2] AS best_bid, numbers[3] AS best_ask,
    numbers[4] AS best_bid_quantity, numbers[5] AS best_ask_quantity,
    if(json_type(doc, '$.sequence_num') LIKE '%BIGINT', doc ->> '$.sequence_num', '0')::BIGINT
        AS sequence_num,
    len(list_filter(numbers, lambda x: isfinite(x))) = 5 AS has_numbers,
    row_number() OVER (PARTITION BY message_id ORDER BY event_no, ticker_no) = 1 AS is_first
FROM typed
