-- Fiscal calendar quarter labels in the order of the first month each covers.
WITH f AS (SELECT quarter, min(year * 100 + month) AS first FROM fiscal_calendar GROUP BY quarter)
SELECT quarter, CAST(first // 100 AS INTEGER) AS first_year, CAST(first % 100 AS INTEGER) AS first_month,
       CAST(row_number() OVER (ORDER BY first, quarter) AS INTEGER) AS position
FROM f
