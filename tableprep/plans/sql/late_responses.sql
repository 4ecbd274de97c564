-- Distinct and late responses per wave, with the longest delay in days.
WITH u AS (SELECT response_id, ANY_VALUE(wave) AS wave, ANY_VALUE(submitted_at) AS ts FROM responses GROUP BY response_id),
p AS (
  SELECT u.wave, COUNT(*) AS responses, COUNT(*) FILTER (WHERE u.ts > f.closes_at) AS late,
         MAX(CASE WHEN u.ts > f.closes_at THEN (epoch_us(u.ts) - epoch_us(f.closes_at)) / 86400000000.0 END) AS max_days_late
  FROM u JOIN fielding_waves f ON f.wave = u.wave GROUP BY u.wave
)
SELECT f.wave, CAST(COALESCE(p.responses, 0) AS BIGINT) AS responses, CAST(COALESCE(p.late, 0) AS BIGINT) AS late,
       100.0 * p.late / NULLIF(p.responses, 0) AS late_pct, CAST(p.max_days_late AS DOUBLE) AS max_days_late
FROM fielding_waves f LEFT JOIN p ON p.wave = f.wave
