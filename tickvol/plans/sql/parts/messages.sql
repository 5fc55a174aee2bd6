-- Every feed message; doc is null unless the payload is a JSON object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS value FROM feed_messages
), objects AS (
    SELECT * EXCLUDE (value), if(json_type(value) = 'OBJECT', value, NULL) AS doc FROM parsed
)
SELECT *,
    doc ->> '$.channel' AS channel,
    coalesce(
        channel = 'heartbeats' OR (doc ->> '$.type') IN ('heartbeat', 'subscriptions', 'error'),
        false
    ) AS is_control
FROM objects
