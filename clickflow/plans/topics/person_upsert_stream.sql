SELECT decode(msg_key) AS person_key, name, age, salary, msg_time AS updated_at
FROM {{person_messages}}
WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR record IS NOT NULL)
QUALIFY record IS NOT NULL AND row_number() OVER (
    PARTITION BY msg_key ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
