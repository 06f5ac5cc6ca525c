-- The combined exclusion list with the lists each material is on.
SELECT material, bool_or(f) AS in_frame_parts, bool_or(e) AS in_excluded_parts FROM (
  SELECT material, true AS f, false AS e FROM frame_parts
  UNION ALL SELECT material, false, true FROM excluded_parts)
WHERE material IS NOT NULL GROUP BY material
