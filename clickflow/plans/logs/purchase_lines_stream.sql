SELECT time_text, customer_id, event_source,
       element ->> '$.ProductId' AS product_id,
       element ->> '$.Price' AS price_text,
       element ->> '$.Quantity' AS quantity_text
FROM (
    SELECT *, unnest(json_extract(record, '$.EventType.Purchase[*]')) AS element
    FROM {{decoded_lines}}
)
