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
rated AS (
  SELECT c.*, isinf(c.mw) OR coalesce(NOT isnan(m.capacity_mw) AND abs(c.mw) > 3 * m.capacity_mw, false) AS bad
  FROM cur c LEFT JOIN meters m USING (meter_id) WHERE c.mw IS NOT NULL
),
kept AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(mw) OVER w AS next_mw
  FROM rated WHERE NOT bad WINDOW w AS (PARTITION BY meter_id ORDER BY ts)
),
clean AS (
  SELECT meter_id, ts, area, mw, false AS estimated FROM kept
  UNION ALL
  SELECT meter_id, ts + k * INTERVAL 1 HOUR, area,
         mw + (next_mw - mw) * (k * 3600000000 / (epoch_us(next_ts) - epoch_us(ts))), true
  FROM kept, range(1, 4) t(k)
  WHERE next_ts - ts <= INTERVAL 4 HOURS AND ts + k * INTERVAL 1 HOUR < next_ts
)
SELECT * FROM clean
