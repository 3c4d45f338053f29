WITH placed AS (
    SELECT *,
           min(place) FILTER (viewed IS NOT NULL) OVER same_session AS first_view,
           max(place) FILTER (is_purchase) OVER same_session AS last_purchase
    FROM {{session_events}}
    WINDOW same_session AS (PARTITION BY customer_id, session_no)
), stages AS (
    SELECT min(event_time)::DATE AS session_day,
           bool_or(viewed IS NOT NULL) AS has_view,
           bool_or(added IS NOT NULL AND place > first_view) AS has_add,
           bool_or(added IS NOT NULL AND place > first_view AND place < last_purchase) AS has_all
    FROM placed
    GROUP BY customer_id, session_no
)
SELECT session_day, count(*) AS sessions, count(*) FILTER (has_view) AS viewed,
       count(*) FILTER (has_add) AS added, count(*) FILTER (has_all) AS purchased
FROM stages
GROUP BY ALL
