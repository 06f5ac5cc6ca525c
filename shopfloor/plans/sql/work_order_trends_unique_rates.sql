-- Work-order hours per unit with each booking kept at most once against rates.
WITH rates AS (
  SELECT * FROM burden_rates
  WHERE activity_key IS NOT NULL OR work_center IS NOT NULL OR rate IS NOT NULL
), overhead AS (
  SELECT activity_key FROM rates GROUP BY activity_key HAVING bool_and(rate IS NOT DISTINCT FROM 0)
), cleaned AS (
  SELECT l.* FROM labor_bookings l
  WHERE l.material IS DISTINCT FROM '#' AND l.work_order IS DISTINCT FROM '#'
    AND NOT EXISTS (SELECT 1 FROM overhead o WHERE o.activity_key IS NOT DISTINCT FROM l.activity_key)
), groups AS (
  SELECT material, work_order, operation_qty,
         CAST(coalesce(sum(CAST(hours_worked AS DECIMAL(24, 6))), 0) AS DOUBLE) AS hours_worked
  FROM cleaned
  WHERE material IS NOT NULL AND work_order IS NOT NULL AND operation_qty IS NOT NULL
  GROUP BY ALL
), usable AS (
  SELECT *, hours_worked / operation_qty AS hours_per_unit FROM groups
  WHERE operation_qty <> 0
), best AS (
  SELECT work_order, arg_max(material, (material, operation_qty)) AS material,
         arg_max(operation_qty, (material, operation_qty)) AS operation_qty,
         arg_max(hours_worked, (material, operation_qty)) AS hours_worked,
         arg_max(hours_per_unit, (material, operation_qty)) AS hours_per_unit
  FROM usable GROUP BY work_order
), periods AS (
  SELECT work_order, arg_max_null(fiscal_period, row_seq) AS fiscal_period FROM cleaned GROUP BY work_order
)
SELECT p.fiscal_period, p.work_order, b.material, b.operation_qty, b.hours_worked, b.hours_per_unit
FROM periods p LEFT JOIN best b ON p.work_order IS NOT DISTINCT FROM b.work_order
WHERE regexp_matches(p.fiscal_period, '\s\d{2}') AND regexp_matches(p.fiscal_period, '\s\d{4}')
