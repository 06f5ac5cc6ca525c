-- Routing steps listed more than once.
SELECT material, operation, count(*) AS entries, count(DISTINCT activity_key) AS activity_keys
FROM routing_steps GROUP BY material, operation HAVING count(*) >= 2
