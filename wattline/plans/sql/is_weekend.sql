WITH b AS (
  SELECT load_id,
         replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area,
         interval_start_time AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw
  FROM area_load
  WHERE market_run_id = 'ACTUAL' AND interval_start_time IS NOT NULL
)
SELECT load_id, ts, CASE WHEN dayofweek(ts AT TIME ZONE 'UTC') IN (0, 6) THEN 1 ELSE 0 END AS is_weekend FROM b
