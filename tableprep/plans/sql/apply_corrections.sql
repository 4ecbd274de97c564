-- Winning correction per answer (latest corrected_at, then larger correction_id) with the raw value before it.
WITH c AS (
  SELECT DISTINCT correction_id, response_id, lower(regexp_replace(variable, '^\s+|\s+$', '', 'g')) AS variable,
         new_value, corrected_at
  FROM response_corrections
),
known AS (
  SELECT * FROM c
  WHERE variable IN ('respondent_id', 'collector_id', 'wave', 'submitted_at', 'survey_version', 'fwb_score', 'save_habit', 'scf_horizon', 'propplan_1', 'propplan_2', 'propplan_3', 'propplan_4', 'manage1_1', 'manage1_2', 'manage1_3', 'manage1_4', 'act1_1', 'act1_2', 'fingoals', 'distress', 'absorbshock', 'volatility', 'endsmeet', 'covercosts', 'mathardship_1', 'mathardship_2', 'mathardship_3', 'mathardship_4', 'mathardship_5', 'mathardship_6', 'shocks_1', 'shocks_2', 'shocks_3', 'shocks_4', 'shocks_5', 'shocks_6', 'shocks_7', 'shocks_8', 'shocks_9', 'shocks_10', 'shocks_11', 'pareduc', 'finsoc2_1', 'finsoc2_2', 'finsoc2_3', 'finsoc2_4', 'finsoc2_5', 'finsoc2_6', 'finsoc2_7', 'earners', 'pphhsize', 'livingarrangement', 'debt_collector', 'materialism_1', 'materialism_2', 'materialism_3', 'outlook_1', 'outlook_2', 'agecat', 'ppincimp', 'ppeduc', 'employ', 'ppgender', 'ppethm', 'lmscore', 'goalconf', 'retire_conf', 'connect', 'fsscore', 'khscore', 'finalwt', 'region', 'employ_other_text')
    AND response_id IN (SELECT response_id FROM responses)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY response_id, variable ORDER BY corrected_at DESC, correction_id DESC) AS r,
         count(*) OVER (PARTITION BY response_id, variable) AS n
  FROM known
),
win AS (SELECT response_id, variable, new_value, correction_id, n FROM ranked WHERE r = 1),
one AS (SELECT DISTINCT * FROM responses)
SELECT w.response_id, w.variable, CASE w.variable WHEN 'respondent_id' THEN TRY_CAST(r.respondent_id AS DOUBLE) WHEN 'collector_id' THEN TRY_CAST(r.collector_id AS DOUBLE) WHEN 'wave' THEN TRY_CAST(r.wave AS DOUBLE) WHEN 'submitted_at' THEN TRY_CAST(r.submitted_at AS DOUBLE) WHEN 'survey_version' THEN TRY_CAST(r.survey_version AS DOUBLE) WHEN 'fwb_score' THEN TRY_CAST(r.fwb_score AS DOUBLE) WHEN 'save_habit' THEN TRY_CAST(r.save_habit AS DOUBLE) WHEN 'scf_horizon' THEN TRY_CAST(r.scf_horizon AS DOUBLE) WHEN 'propplan_1' THEN TRY_CAST(r.propplan_1 AS DOUBLE) WHEN 'propplan_2' THEN TRY_CAST(r.propplan_2 AS DOUBLE) WHEN 'propplan_3' THEN TRY_CAST(r.propplan_3 AS DOUBLE) WHEN 'propplan_4' THEN TRY_CAST(r.propplan_4 AS DOUBLE) WHEN 'manage1_1' THEN TRY_CAST(r.manage1_1 AS DOUBLE) WHEN 'manage1_2' THEN TRY_CAST(r.manage1_2 AS DOUBLE) WHEN 'manage1_3' THEN TRY_CAST(r.manage1_3 AS DOUBLE) WHEN 'manage1_4' THEN TRY_CAST(r.manage1_4 AS DOUBLE) WHEN 'act1_1' THEN TRY_CAST(r.act1_1 AS DOUBLE) WHEN 'act1_2' THEN TRY_CAST(r.act1_2 AS DOUBLE) WHEN 'fingoals' THEN TRY_CAST(r.fingoals AS DOUBLE) WHEN 'distress' THEN TRY_CAST(r.distress AS DOUBLE) WHEN 'absorbshock' THEN TRY_CAST(r.absorbshock AS DOUBLE) WHEN 'volatility' THEN TRY_CAST(r.volatility AS DOUBLE) WHEN 'endsmeet' THEN TRY_CAST(r.endsmeet AS DOUBLE) WHEN 'covercosts' THEN TRY_CAST(r.covercosts AS DOUBLE) WHEN 'mathardship_1' THEN TRY_CAST(r.mathardship_1 AS DOUBLE) WHEN 'mathardship_2' THEN TRY_CAST(r.mathardship_2 AS DOUBLE) WHEN 'mathardship_3' THEN TRY_CAST(r.mathardship_3 AS DOUBLE) WHEN 'mathardship_4' THEN TRY_CAST(r.mathardship_4 AS DOUBLE) WHEN 'mathardship_5' THEN TRY_CAST(r.mathardship_5 AS DOUBLE) WHEN 'mathardship_6' THEN TRY_CAST(r.mathardship_6 AS DOUBLE) WHEN 'shocks_1' THEN TRY_CAST(r.shocks_1 AS DOUBLE) WHEN 'shocks_2' THEN TRY_CAST(r.shocks_2 AS DOUBLE) WHEN 'shocks_3' THEN TRY_CAST(r.shocks_3 AS DOUBLE) WHEN 'shocks_4' THEN TRY_CAST(r.shocks_4 AS DOUBLE) WHEN 'shocks_5' THEN TRY_CAST(r.shocks_5 AS DOUBLE) WHEN 'shocks_6' THEN TRY_CAST(r.shocks_6 AS DOUBLE) WHEN 'shocks_7' THEN TRY_CAST(r.shocks_7 AS DOUBLE) WHEN 'shocks_8' THEN TRY_CAST(r.shocks_8 AS DOUBLE) WHEN 'shocks_9' THEN TRY_CAST(r.shocks_9 AS DOUBLE) WHEN 'shocks_10' THEN TRY_CAST(r.shocks_10 AS DOUBLE) WHEN 'shocks_11' THEN TRY_CAST(r.shocks_11 AS DOUBLE) WHEN 'pareduc' THEN TRY_CAST(r.pareduc AS DOUBLE) WHEN 'finsoc2_1' THEN TRY_CAST(r.finsoc2_1 AS DOUBLE) WHEN 'finsoc2_2' THEN TRY_CAST(r.finsoc2_2 AS DOUBLE) WHEN 'finsoc2_3' THEN TRY_CAST(r.finsoc2_3 AS DOUBLE) WHEN 'finsoc2_4' THEN TRY_CAST(r.finsoc2_4 AS DOUBLE) WHEN 'finsoc2_5' THEN TRY_CAST(r.finsoc2_5 AS DOUBLE) WHEN 'finsoc2_6' THEN TRY_CAST(r.finsoc2_6 AS DOUBLE) WHEN 'finsoc2_7' THEN TRY_CAST(r.finsoc2_7 AS DOUBLE) WHEN 'earners' THEN TRY_CAST(r.earners AS DOUBLE) WHEN 'pphhsize' THEN TRY_CAST(r.pphhsize AS DOUBLE) WHEN 'livingarrangement' THEN TRY_CAST(r.livingarrangement AS DOUBLE) WHEN 'debt_collector' THEN TRY_CAST(r.debt_collector AS DOUBLE) WHEN 'materialism_1' THEN TRY_CAST(r.materialism_1 AS DOUBLE) WHEN 'materialism_2' THEN TRY_CAST(r.materialism_2 AS DOUBLE) WHEN 'materialism_3' THEN TRY_CAST(r.materialism_3 AS DOUBLE) WHEN 'outlook_1' THEN TRY_CAST(r.outlook_1 AS DOUBLE) WHEN 'outlook_2' THEN TRY_CAST(r.outlook_2 AS DOUBLE) WHEN 'agecat' THEN TRY_CAST(r.agecat AS DOUBLE) WHEN 'ppincimp' THEN TRY_CAST(r.ppincimp AS DOUBLE) WHEN 'ppeduc' THEN TRY_CAST(r.ppeduc AS DOUBLE) WHEN 'employ' THEN TRY_CAST(r.employ AS DOUBLE) WHEN 'ppgender' THEN TRY_CAST(r.ppgender AS DOUBLE) WHEN 'ppethm' THEN TRY_CAST(r.ppethm AS DOUBLE) WHEN 'lmscore' THEN TRY_CAST(r.lmscore AS DOUBLE) WHEN 'goalconf' THEN TRY_CAST(r.goalconf AS DOUBLE) WHEN 'retire_conf' THEN TRY_CAST(r.retire_conf AS DOUBLE) WHEN 'connect' THEN TRY_CAST(r.connect AS DOUBLE) WHEN 'fsscore' THEN TRY_CAST(r.fsscore AS DOUBLE) WHEN 'khscore' THEN TRY_CAST(r.khscore AS DOUBLE) WHEN 'finalwt' THEN TRY_CAST(r.finalwt AS DOUBLE) WHEN 'region' THEN TRY_CAST(r.region AS DOUBLE) WHEN 'employ_other_text' THEN TRY_CAST(r.employ_other_text AS DOUBLE) END AS value_before, w.new_value AS value_after,
       w.correction_id, CAST(w.n AS BIGINT) AS corrections
FROM win w JOIN one r ON r.response_id = w.response_id
