-- Responses missing at most 30% of the 17 core answers.
SELECT response_id, row_missing_core_pct FROM (
  SELECT response_id, CAST(0
      + CASE WHEN save_habit IS NULL OR save_habit IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN scf_horizon IS NULL OR scf_horizon IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN act1_1 IS NULL OR act1_1 IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN act1_2 IS NULL OR act1_2 IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN fingoals IS NULL OR fingoals IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN goalconf IS NULL OR goalconf IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN distress IS NULL OR distress IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN absorbshock IS NULL OR absorbshock IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN volatility IS NULL OR volatility IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN endsmeet IS NULL OR endsmeet IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN agecat IS NULL OR agecat IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN ppincimp IS NULL OR ppincimp IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN ppeduc IS NULL OR ppeduc IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN employ IS NULL OR employ IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN lmscore IS NULL OR lmscore IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN fsscore IS NULL OR fsscore IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
      + CASE WHEN khscore IS NULL OR isnan(khscore) OR khscore IN (SELECT code FROM missing_codes WHERE applies_to IS NULL) THEN 1 ELSE 0 END
    AS DOUBLE) / 17.0 AS row_missing_core_pct
  FROM responses
) WHERE row_missing_core_pct <= 0.30
