SELECT opens AS window_start, opens + INTERVAL 5 MINUTE AS window_end, event_source,
       count(*) AS event_count, count(added) AS cart_adds,
       count(*) FILTER (is_purchase) AS purchases
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS opens
    FROM {{timed_events}}
)
GROUP BY ALL
