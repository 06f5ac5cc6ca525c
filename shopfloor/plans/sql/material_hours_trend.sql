-- Mean actual hours per unit per material and fiscal month, from the work-order trends.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  LEFT JOIN rates r ON l.activity_key IS NOT DISTINCT FROM r.activity_key
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND r.rate IS DISTINCT FROM 0
), groups AS (
  SELECT material, work_order, operation_qty,
         CAST(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS DOUBLE) AS hours_worked
  FROM cleaned
  WHERE material IS NOT NULL AND work_order IS NOT NULL AND operation_qty IS NOT NULL
  GROUP BY ALL
), usable AS (
  SELECT *, hours_worked / operation_qty AS hours_per_unit FROM groups WHERE operation_qty <> 0
), best AS (
  SELECT work_order, arg_max(material, (material, operation_qty)) AS material,
         arg_max(hours_worked, (material, operation_qty)) AS hours_worked,
         arg_max(hours_per_unit, (material, operation_qty)) AS hours_per_unit
  FROM usable GROUP BY work_order
), periods AS (
  SELECT work_order, arg_max_null(fiscal_period, row_seq) AS fiscal_period FROM cleaned GROUP BY work_order
), trends AS (
  SELECT p.fiscal_period, b.material, b.hours_worked, b.hours_per_unit
  FROM periods p JOIN best b ON p.work_order IS NOT DISTINCT FROM b.work_order
  WHERE regexp_matches(p.fiscal_period, '\s\d{2}') AND regexp_matches(p.fiscal_period, '\s\d{4}')
)
SELECT material, CAST(regexp_extract(fiscal_period, '\s(\d{4})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(fiscal_period, '\s(\d{2})', 1) AS INTEGER) AS month,
       count(*) AS orders, avg(hours_per_unit) AS mean_hours_per_unit, sum(hours_worked) AS total_hours
FROM trends GROUP BY 1, 2, 3
