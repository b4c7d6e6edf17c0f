-- Each age band text with its upper age and the number of person rows holding it.
SELECT age_group,
       coalesce(TRY_CAST(coalesce(
           nullif(regexp_extract(age_group, '^\s*[0-9]+\s*-\s*([0-9]+)\s*$', 1), ''),
           nullif(regexp_extract(age_group, '^\s*([0-9]+)\s*\+?\s*$', 1), '')) AS INTEGER), 0) AS max_age,
       count(*) AS rows
FROM person
GROUP BY age_group
