WITH days AS (
    SELECT DISTINCT customer_id, event_time::DATE AS active_day FROM {{customer_events}}
), members AS (
    SELECT customer_id, min(active_day) AS cohort_day,
           count(*) OVER (PARTITION BY min(active_day)) AS cohort_size
    FROM days
    GROUP BY customer_id
)
SELECT cohort_day, (active_day - cohort_day)::INTEGER AS days_since, count(*) AS active_customers,
       cohort_size, count(*) / cohort_size AS retention
FROM days JOIN members USING (customer_id)
GROUP BY cohort_day, days_since, cohort_size
