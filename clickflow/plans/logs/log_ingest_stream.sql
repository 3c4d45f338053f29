SELECT time_text, customer_id, record ->> '$.EventType' AS event_type, event_source
FROM {{decoded_lines}}
WHERE regexp_matches(line_text, '[^ \t\r\n]')
