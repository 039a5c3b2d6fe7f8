-- Persons that break no declared rule: required values present, ids in range, names at most 50 characters.
SELECT * FROM person
WHERE id IS NOT NULL AND _v IS NOT NULL AND created IS NOT NULL AND updated IS NOT NULL AND family_name IS NOT NULL
  AND id BETWEEN 0 AND 4294967295 AND _v BETWEEN 0 AND 4294967295
  AND length(family_name) <= 50 AND coalesce(length(given_name), 0) <= 50 AND coalesce(length(middle_name), 0) <= 50
