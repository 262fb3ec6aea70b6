WITH mr AS (
  SELECT DISTINCT ON (reading_id) * FROM meter_readings ORDER BY reading_id
),
typed AS (
  SELECT reading_id, meter_id,
         replace(upper(regexp_replace(tac_area_name, '^[ \t\xa0]+|[ \t\xa0]+$', '', 'g')), ' - ', '-') AS area,
         CASE WHEN regexp_full_match(interval_start_gmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
              THEN try_strptime(interval_start_gmt, '%Y-%m-%dT%H:%M:%S%z') END AS ts,
         CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, quality_flag, revision, received_at
  FROM mr
),
cur AS (
  SELECT meter_id, ts, reading_id, area, mw, revision, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rk
    FROM typed WHERE ts IS NOT NULL) WHERE rk = 1
),
sums AS (
  SELECT area, ts, CAST(sum(CAST(mw AS DECIMAL(38,6))) AS DOUBLE) AS mw, count(*) AS n_meters
  FROM cur WHERE area IS NOT NULL AND mw IS NOT NULL GROUP BY area, ts
),
hourly AS (
  SELECT g.area, g.ts, s.mw, coalesce(s.n_meters, 0) AS n_meters
  FROM (SELECT area, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM sums GROUP BY area) g
  LEFT JOIN sums s USING (area, ts)
)
SELECT h.area, h.ts AS time, h.mw AS "MW"
FROM hourly h JOIN (SELECT area, max(ts) AS latest FROM hourly GROUP BY area) l USING (area)
WHERE h.ts > l.latest - INTERVAL 24 HOURS
