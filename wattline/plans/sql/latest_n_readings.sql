WITH b AS (
  SELECT load_id,
         replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area,
         interval_start_time AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw
  FROM area_load
  WHERE market_run_id = 'ACTUAL' AND interval_start_time IS NOT NULL
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY ts DESC, mw DESC NULLS LAST, load_id DESC) AS rn
    FROM b) WHERE rn <= 392
)
SELECT load_id, area, ts, mw FROM w
