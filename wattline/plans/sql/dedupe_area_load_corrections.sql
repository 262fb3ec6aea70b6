WITH k AS (
  SELECT replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area, market_run_id, interval_start_time AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, tac_area_name
  FROM area_load
)
SELECT area, market_run_id, ts, max(mw) AS mw, count(*) AS n_versions, count(DISTINCT mw) >= 2 AS has_conflict
FROM k WHERE ts IS NOT NULL GROUP BY area, market_run_id, ts
