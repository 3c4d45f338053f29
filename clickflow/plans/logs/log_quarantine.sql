SELECT file_id, line_no,
       CASE WHEN NOT regexp_matches(coalesce(line_text, ''), '[^ \t\r\n]') THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN json_type(record, '$.CustomerId') IS DISTINCT FROM 'VARCHAR' OR customer_id = ''
                THEN 'no_customer'
            WHEN coalesce(record ->> '$.EventType.ProductView', record ->> '$.EventType.AddToCart',
                          record ->> '$.EventType.Purchase') IS NULL THEN 'unknown_event'
       END AS reason,
       line_text
FROM {{decoded_lines}}
WHERE reason IS NOT NULL
