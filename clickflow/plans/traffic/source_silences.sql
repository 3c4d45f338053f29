SELECT *, date_diff('second', silent_from, silent_until) AS silent_seconds
FROM (
    SELECT event_source,
           lag(event_time) OVER (PARTITION BY event_source ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM {{timed_events}}
    WHERE event_source <> 'LoggedOut'
)
WHERE silent_seconds > 1800
