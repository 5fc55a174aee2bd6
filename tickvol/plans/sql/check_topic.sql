SELECT row_number() OVER (ORDER BY message_id)::INT AS sample_no, message_id, received_at,
    array_to_string(list_sort(list_distinct(json_keys(doc))), ',') AS field_names,
    doc ->> '$.timestamp' AS message_timestamp,
    count(*) OVER () AS total_messages, count(doc) OVER () AS object_messages,
    count(*) OVER () >= 10 AS ok
FROM {messages}
QUALIFY sample_no <= 5
