-- Missing cells, missing percent (half to even) and distinct observed values of every response column but the key.
WITH num AS (SELECT unnest(['respondent_id', 'collector_id', 'wave', 'survey_version', 'fwb_score', 'save_habit', 'scf_horizon', 'propplan_1', 'propplan_2', 'propplan_3', 'propplan_4', 'manage1_1', 'manage1_2', 'manage1_3', 'manage1_4', 'act1_1', 'act1_2', 'fingoals', 'distress', 'absorbshock', 'volatility', 'endsmeet', 'covercosts', 'mathardship_1', 'mathardship_2', 'mathardship_3', 'mathardship_4', 'mathardship_5', 'mathardship_6', 'shocks_1', 'shocks_2', 'shocks_3', 'shocks_4', 'shocks_5', 'shocks_6', 'shocks_7', 'shocks_8', 'shocks_9', 'shocks_10', 'shocks_11', 'pareduc', 'finsoc2_1', 'finsoc2_2', 'finsoc2_3', 'finsoc2_4', 'finsoc2_5', 'finsoc2_6', 'finsoc2_7', 'earners', 'pphhsize', 'livingarrangement', 'debt_collector', 'materialism_1', 'materialism_2', 'materialism_3', 'outlook_1', 'outlook_2', 'agecat', 'ppincimp', 'ppeduc', 'employ', 'ppgender', 'ppethm', 'lmscore', 'goalconf', 'retire_conf', 'connect', 'fsscore', 'khscore', 'finalwt']) AS variable, unnest([CAST(respondent_id AS DOUBLE), CAST(collector_id AS DOUBLE), CAST(wave AS DOUBLE), CAST(survey_version AS DOUBLE), CAST(fwb_score AS DOUBLE), CAST(save_habit AS DOUBLE), CAST(scf_horizon AS DOUBLE), CAST(propplan_1 AS DOUBLE), CAST(propplan_2 AS DOUBLE), CAST(propplan_3 AS DOUBLE), CAST(propplan_4 AS DOUBLE), CAST(manage1_1 AS DOUBLE), CAST(manage1_2 AS DOUBLE), CAST(manage1_3 AS DOUBLE), CAST(manage1_4 AS DOUBLE), CAST(act1_1 AS DOUBLE), CAST(act1_2 AS DOUBLE), CAST(fingoals AS DOUBLE), CAST(distress AS DOUBLE), CAST(absorbshock AS DOUBLE), CAST(volatility AS DOUBLE), CAST(endsmeet AS DOUBLE), CAST(covercosts AS DOUBLE), CAST(mathardship_1 AS DOUBLE), CAST(mathardship_2 AS DOUBLE), CAST(mathardship_3 AS DOUBLE), CAST(mathardship_4 AS DOUBLE), CAST(mathardship_5 AS DOUBLE), CAST(mathardship_6 AS DOUBLE), CAST(shocks_1 AS DOUBLE), CAST(shocks_2 AS DOUBLE), CAST(shocks_3 AS DOUBLE), CAST(shocks_4 AS DOUBLE), CAST(shocks_5 AS DOUBLE), CAST(shocks_6 AS DOUBLE), CAST(shocks_7 AS DOUBLE), CAST(shocks_8 AS DOUBLE), CAST(shocks_9 AS DOUBLE), CAST(shocks_10 AS DOUBLE), CAST(shocks_11 AS DOUBLE), CAST(pareduc AS DOUBLE), CAST(finsoc2_1 AS DOUBLE), CAST(finsoc2_2 AS DOUBLE), CAST(finsoc2_3 AS DOUBLE), CAST(finsoc2_4 AS DOUBLE), CAST(finsoc2_5 AS DOUBLE), CAST(finsoc2_6 AS DOUBLE), CAST(finsoc2_7 AS DOUBLE), CAST(earners AS DOUBLE), CAST(pphhsize AS DOUBLE), CAST(livingarrangement AS DOUBLE), CAST(debt_collector AS DOUBLE), CAST(materialism_1 AS DOUBLE), CAST(materialism_2 AS DOUBLE), CAST(materialism_3 AS DOUBLE), CAST(outlook_1 AS DOUBLE), CAST(outlook_2 AS DOUBLE), CAST(agecat AS DOUBLE), CAST(ppincimp AS DOUBLE), CAST(ppeduc AS DOUBLE), CAST(employ AS DOUBLE), CAST(ppgender AS DOUBLE), CAST(ppethm AS DOUBLE), CAST(lmscore AS DOUBLE), CAST(goalconf AS DOUBLE), CAST(retire_conf AS DOUBLE), CAST(connect AS DOUBLE), CAST(fsscore AS DOUBLE), CAST(khscore AS DOUBLE), CAST(finalwt AS DOUBLE)]) AS v FROM responses),
str AS (SELECT unnest(['region', 'employ_other_text']) AS variable, unnest([region, employ_other_text]) AS s FROM responses),
cells AS (
  SELECT variable, CASE WHEN (v IS NULL OR isnan(v) OR (variable NOT IN ('respondent_id', 'collector_id', 'wave') AND v IN (SELECT CAST(code AS DOUBLE) FROM missing_codes WHERE applies_to IS NULL))) THEN NULL ELSE CAST(v + 0.0 AS VARCHAR) END AS k FROM num
  UNION ALL SELECT variable, s AS k FROM str
  UNION ALL SELECT 'submitted_at' AS variable, CAST(epoch_us(submitted_at) AS VARCHAR) AS k FROM responses
),
agg AS (SELECT variable, CAST(count(*) AS BIGINT) AS n, CAST(count(*) - count(k) AS BIGINT) AS missing_n,
               CAST(count(DISTINCT k) AS BIGINT) AS n_unique FROM cells GROUP BY variable)
SELECT variable, missing_n, CAST(round_even(100.0 * missing_n / n * 100, 0) / 100 AS DOUBLE) AS missing_pct, n_unique FROM agg
