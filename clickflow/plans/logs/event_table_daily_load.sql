SELECT file_id, line_no, event_time::DATE AS event_day, event_time, customer_id,
       CASE WHEN event_type.purchase IS NOT NULL THEN 'purchase'
            WHEN event_type.add_to_cart IS NOT NULL THEN 'add_to_cart'
            WHEN event_type.product_view IS NOT NULL THEN 'product_view'
            ELSE 'other' END AS kind,
       event_source
FROM {{timed_events}}
