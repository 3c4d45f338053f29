-- The views and adds that show a product at a real price; branch puts a row's view first.
SELECT *
FROM (
    SELECT event_time, file_id, line_no, 1 AS branch, viewed AS product_id,
           event_type.product_view.price
    FROM {{timed_events}}
    UNION ALL
    SELECT event_time, file_id, line_no, 2, added, event_type.add_to_cart.price
    FROM {{timed_events}}
)
WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
