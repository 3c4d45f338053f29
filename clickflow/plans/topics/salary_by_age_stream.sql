SELECT msg_time::DATE AS message_day, age // 10 * 10 AS age_band, count(*) AS messages,
       avg(salary) AS mean_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM (SELECT DISTINCT msg_partition, msg_offset, msg_time, age, salary FROM {{person_messages}})
WHERE age BETWEEN 0 AND 119 AND salary >= 0
GROUP BY ALL
