WITH typed AS (
  SELECT reading_id, meter_id,
         replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area,
         CASE WHEN regexp_full_match(interval_start_gmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
              THEN try_strptime(interval_start_gmt, '%Y-%m-%dT%H:%M:%S%z') END AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, revision, received_at, source_file
  FROM meter_readings
),
valid AS (
  SELECT *, (epoch_us(received_at) - epoch_us(ts) - 3600000000) / 3600000000.0 AS late_hours
  FROM typed WHERE ts IS NOT NULL
),
delivered AS (
  SELECT source_file, area, count(*) AS n_readings,
         count(*) FILTER (WHERE late_hours > 24) AS n_late,
         max(late_hours) FILTER (WHERE late_hours > 24) AS max_late_hours
  FROM valid GROUP BY source_file, area
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rk
    FROM valid) WHERE rk = 1
),
before AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rk
    FROM valid WHERE late_hours <= 24) WHERE rk = 1
),
loads_now AS (SELECT area, ts, sum(mw::DECIMAL(38,6)) AS mw FROM cur WHERE area IS NOT NULL GROUP BY area, ts),
loads_before AS (SELECT area, ts, sum(mw::DECIMAL(38,6)) AS mw FROM before WHERE area IS NOT NULL GROUP BY area, ts),
hours AS (
  SELECT area, ts FROM loads_now FULL JOIN loads_before USING (area, ts)
  WHERE loads_now.mw IS DISTINCT FROM loads_before.mw
),
changed AS (
  SELECT c.source_file, c.area, count(*) AS n_current_late, count(DISTINCT h.ts) AS n_hours_changed
  FROM cur c LEFT JOIN hours h ON c.area = h.area AND c.ts = h.ts
  WHERE c.late_hours > 24 GROUP BY c.source_file, c.area
)
SELECT d.source_file, d.area, d.n_readings, d.n_late, d.max_late_hours,
       coalesce(c.n_current_late, 0) AS n_current_late, coalesce(c.n_hours_changed, 0) AS n_hours_changed
FROM delivered d LEFT JOIN changed c
  ON d.source_file = c.source_file AND d.area IS NOT DISTINCT FROM c.area
