WITH events AS {{customer_events}},
prices AS (
    SELECT product_id, last(price ORDER BY event_time, file_id, line_no, branch) AS current_price
    FROM {{sightings}}
    GROUP BY ALL
),
bought AS (SELECT customer_id, place, unnest(purchased) AS product_id FROM events)
SELECT adds.customer_id, prices.product_id, current_price, max(added_value) AS highest_price,
       count(*) AS open_items, max(event_time) AS last_added
FROM events adds
JOIN prices ON prices.product_id = added
ANTI JOIN bought
    ON bought.customer_id = adds.customer_id AND bought.product_id = added
       AND bought.place > adds.place
WHERE added_value > current_price
GROUP BY ALL
