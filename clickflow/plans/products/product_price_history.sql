WITH sightings AS (
    SELECT *, row_number() OVER (ORDER BY event_time, file_id, line_no, branch) AS place
    FROM {{sightings}}
), versions AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY place) AS version_no
    FROM (
        SELECT *,
               price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY place)
                   AS changed
        FROM sightings
    )
)
SELECT product_id, version_no, price, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM versions
GROUP BY product_id, version_no, price
