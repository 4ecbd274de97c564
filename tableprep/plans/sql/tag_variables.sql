-- Priority, research questions and fixed criteria of each present variable.
WITH r AS (
  SELECT variable, ARG_MAX(family, position) AS family
  FROM variable_catalog GROUP BY variable
  HAVING variable IN (SELECT column_name FROM (DESCRIBE responses))
)
SELECT r.variable, r.family AS "group", 'Yes' AS criterion_theoretical_relevance,
       COALESCE(p.research_questions, 'RQ1,RQ3,RQ4') AS criterion_direct_link_to_rq,
       'pending quality check' AS criterion_data_quality_variation,
       'checked by variable-family design' AS criterion_non_redundancy,
       COALESCE(p.priority, 'medium') AS priority
FROM r LEFT JOIN family_policy p ON p.family = r.family
