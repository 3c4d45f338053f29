-- The person topic, decoded; record is null unless the value is a JSON object in UTF-8.
SELECT *,
       record ->> '$.Name' AS name,
       CASE WHEN json_type(record, '$.Age') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.Age' AS INTEGER) END AS age,
       CASE WHEN json_type(record, '$.Salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> '$.Salary' AS DOUBLE) END AS salary
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time),
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                THEN text END::JSON AS record
    FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages WHERE topic = 'Topic1')
)
