-- Purchase rows whose non-NULL price text cannot be read as a number.
SELECT row_seq, period_key, material, price_text FROM purchase_history
WHERE price_text IS NOT NULL
  AND NOT regexp_full_match(replace(replace(price_text, '$', ''), ',', ''), '\s*[-+]?[0-9]+(\.[0-9]+)?\s*')
