WITH RECURSIVE keyed AS (
  SELECT customer_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_key,
         nullif(array_to_string(list_sort(list_filter(regexp_split_to_array(lower(customer_name), '[\s,]+'), lambda x: x <> '')), ' '), '')
           AS name_key
  FROM customers),
links AS (
  SELECT a.customer_id AS a, b.customer_id AS b
  FROM keyed a JOIN keyed b ON a.email_key = b.email_key
    OR (a.name_key = b.name_key AND levenshtein(a.email_key, b.email_key) <= 2)),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM customers
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
people AS (SELECT a AS customer_id, min(b) AS person_id, count(*) AS accounts FROM reached GROUP BY a)
SELECT customer_id, person_id, accounts FROM people
