SELECT time_text, customer_id, event_source, added AS product_id,
       record ->> '$.EventType.AddToCart.Price' AS price_text
FROM {{decoded_lines}}
WHERE price_text IS NOT NULL
