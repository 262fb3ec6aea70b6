WITH k AS (
  SELECT replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area, market_run_id, interval_start_time AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, tac_area_name
  FROM area_load
),
t AS (
  SELECT area, market_run_id, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
         count(*) FILTER (WHERE mw IS NULL) AS n_null_mw, count(DISTINCT ts) AS n_hours,
         min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) FILTER (WHERE tac_area_name <> area) AS n_dirty_names
  FROM k WHERE area IS NOT NULL GROUP BY area, market_run_id
),
g AS (
  SELECT d.area, d.market_run_id, count(*) AS on_grid
  FROM (SELECT DISTINCT area, market_run_id, ts FROM k WHERE area IS NOT NULL AND ts IS NOT NULL) d
  JOIN t USING (area, market_run_id)
  WHERE (epoch_us(d.ts) - epoch_us(t.first_ts)) % 3600000000 = 0
  GROUP BY d.area, d.market_run_id
)
SELECT area, market_run_id, n_rows, n_null_ts, n_null_mw, n_hours, n_rows - n_null_ts - n_hours AS n_repeated,
       first_ts, last_ts,
       CASE WHEN first_ts IS NULL THEN 0
            ELSE CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 3600000000) + 1 - coalesce(on_grid, 0) AS BIGINT) END AS n_missing_hours,
       n_dirty_names
FROM t LEFT JOIN g USING (area, market_run_id)
