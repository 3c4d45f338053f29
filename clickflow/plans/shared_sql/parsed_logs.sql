-- The server logs with event_time, which is null where time_text is invalid.
SELECT *,
       CASE WHEN regexp_full_match(time_text, '\d\d?:\d\d?:\d{4} \d\d?:\d\d?:\d\d?')
                 AND time_text NOT LIKE '%:0000 %'
            THEN try_strptime(time_text, '%d:%m:%Y %H:%M:%S') END AS event_time,
       event_type.product_view.product_id AS viewed,
       event_type.add_to_cart.product_id AS added,
       CASE WHEN isfinite(event_type.add_to_cart.price)
            THEN event_type.add_to_cart.price ELSE 0 END AS added_value,
       list_transform(event_type.purchase, lambda line: line.product_id) AS purchased,
       coalesce(len(event_type.purchase) > 0, false) AS is_purchase,
       event_source IS NOT DISTINCT FROM 'LoggedOut' AS is_logout
FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM server_logs)
