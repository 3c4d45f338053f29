WITH gaps(gap_seconds) AS (VALUES (5), (60), (300), (1800), (3600)),
marked AS (
    SELECT gap_seconds, customer_id, place, event_time,
           coalesce(lag(is_logout) OVER earlier
                    OR epoch(event_time) - epoch(lag(event_time) OVER earlier) > gap_seconds,
                    true) AS starts
    FROM (SELECT *, unnest((SELECT list(gap_seconds) FROM gaps)) AS gap_seconds
          FROM {{customer_events}})
    WINDOW earlier AS (PARTITION BY gap_seconds, customer_id ORDER BY place)
),
sessions AS (
    SELECT gap_seconds, count(*) AS events,
           epoch(max(event_time)) - epoch(min(event_time)) AS seconds
    FROM (
        SELECT *, count(*) FILTER (starts)
                      OVER (PARTITION BY gap_seconds, customer_id ORDER BY place) AS session_no
        FROM marked
    )
    GROUP BY gap_seconds, customer_id, session_no
)
SELECT gap_seconds, count(events) AS sessions, count(*) FILTER (events = 1) AS bounces,
       avg(events) AS mean_events, avg(seconds) AS mean_seconds
FROM gaps LEFT JOIN sessions USING (gap_seconds)
GROUP BY ALL
