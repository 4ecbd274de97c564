-- Distinct catalog names: first position, family of the last listing, presence.
SELECT variable, CAST(MIN(position) AS INTEGER) AS position, ARG_MAX(family, position) AS family,
       variable IN (SELECT column_name FROM (DESCRIBE responses)) AS present
FROM variable_catalog GROUP BY variable
