SELECT date_trunc('hour', event_time) AS hour_start, event_source,
       count(DISTINCT (file_id, line_no)) AS purchases,
       count(*) FILTER (usable) AS usable_lines,
       count(*) FILTER (NOT usable) AS unusable_lines,
       coalesce(sum(units), 0)::BIGINT AS units,
       coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS revenue
FROM {{purchase_elements}}
GROUP BY ALL
