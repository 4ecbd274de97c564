-- Moves of panel members between well-being bands, from one answered wave to the next.
WITH scored AS (
  SELECT respondent_id, wave, fwb_score,
         row_number() OVER (PARTITION BY respondent_id, wave ORDER BY submitted_at DESC, response_id DESC) AS r
  FROM responses WHERE fwb_score IS NOT NULL AND fwb_score NOT IN (-5, -4, -3, -2, -1, 98, 99)
),
banded AS (
  SELECT respondent_id, wave, fwb_score, CASE WHEN fwb_score < 44 THEN 'Low' WHEN fwb_score <= 61 THEN 'Medium' ELSE 'High' END AS band
  FROM scored WHERE r = 1
),
moved AS (
  SELECT wave AS from_wave, lead(wave) OVER w AS to_wave, band AS from_band, lead(band) OVER w AS to_band,
         lead(fwb_score) OVER w - fwb_score AS change
  FROM banded WINDOW w AS (PARTITION BY respondent_id ORDER BY wave)
)
SELECT from_wave, to_wave, from_band, to_band, count(*) AS moves,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY from_wave, to_wave, from_band) AS DOUBLE) AS share, avg(change) AS mean_change
FROM moved WHERE to_wave IS NOT NULL GROUP BY from_wave, to_wave, from_band, to_band
