WITH received AS (
    SELECT topic, msg_partition, msg_offset, msg_time, count(*) AS deliveries,
           lag(msg_offset) OVER earlier AS last_offset, max(msg_time) OVER earlier AS latest_time
    FROM topic_messages
    GROUP BY topic, msg_partition, msg_offset, msg_time
    WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redeliveries, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS next_offset, count(*) FILTER (msg_offset - last_offset > 1) AS gaps,
       next_offset - first_offset - messages AS missing_offsets,
       count(*) FILTER (msg_time < latest_time) AS out_of_order
FROM received
GROUP BY topic, msg_partition
