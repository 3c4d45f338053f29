SELECT time_text, customer_id, event_source, added AS product_id, price
FROM {{decoded_lines}}
WHERE added IS NOT NULL
