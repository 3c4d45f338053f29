WITH known AS {{session_events}}, adds AS (
    SELECT *,
           EXISTS (SELECT 1 FROM known AS later
                   WHERE later.customer_id = known.customer_id
                     AND later.session_no = known.session_no
                     AND later.is_purchase AND later.place > known.place
                     AND list_contains(later.purchased, known.added)) AS bought
    FROM known
    WHERE added IS NOT NULL
)
SELECT customer_id, session_no, count(*) AS total_items, count(*) FILTER (bought) AS bought_items,
       sum(added_value) AS total_price,
       coalesce(sum(added_value) FILTER (NOT bought), 0) AS abandoned_price,
       CASE bought_items WHEN total_items THEN 'bought' WHEN 0 THEN 'abandoned'
            ELSE 'partial' END AS outcome
FROM adds
GROUP BY customer_id, session_no
