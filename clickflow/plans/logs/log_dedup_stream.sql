SELECT file_id, line_no, arrived_at, time_text, customer_id, event_source
FROM {{parsed_logs}}
QUALIFY row_number() OVER (PARTITION BY time_text, customer_id, event_source, event_type
                           ORDER BY arrived_at, file_id, line_no) = 1
