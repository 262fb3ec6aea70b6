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
),
raw AS (
  SELECT area, ts, mw,
         hour(ts AT TIME ZONE 'UTC') AS hour_of_day,
         dayofweek(ts AT TIME ZONE 'UTC') + 1 AS day_of_week,
         month(ts AT TIME ZONE 'UTC') AS month_of_year,
         weekofyear(ts AT TIME ZONE 'UTC') AS week_of_year,
         CASE WHEN dayofweek(ts AT TIME ZONE 'UTC') IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
         lag(mw, 1) OVER o AS lag_1,
         lag(mw, 24) OVER o AS lag_24,
         lag(mw, 168) OVER o AS lag_168,
         CASE WHEN count(mw) OVER f4 > 0
              THEN CAST(sum(CAST(mw AS DECIMAL(38,6))) OVER f4 AS DOUBLE) / count(mw) OVER f4 END AS avg_4,
         CASE WHEN count(mw) OVER f169 > 0
              THEN CAST(sum(CAST(mw AS DECIMAL(38,6))) OVER f169 AS DOUBLE) / count(mw) OVER f169 END AS avg_169
  FROM hourly
  WINDOW o AS (PARTITION BY area ORDER BY ts),
         f4 AS (PARTITION BY area ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         f169 AS (PARTITION BY area ORDER BY ts ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
),
med AS (
  SELECT area,
         quantile_disc(lag_24, 0.5) AS m_lag_24, quantile_disc(lag_168, 0.5) AS m_lag_168,
         quantile_disc(avg_4, 0.5) AS m_avg_4, quantile_disc(avg_169, 0.5) AS m_avg_169,
         count(*) AS n_rows
  FROM raw GROUP BY area
),
feat AS (
  SELECT r.area, r.ts, r.mw, hour_of_day, day_of_week, month_of_year, week_of_year, is_weekend,
         coalesce(lag_1, mw) AS lag_1,
         coalesce(lag_24, m_lag_24) AS lag_24, coalesce(lag_168, m_lag_168) AS lag_168,
         coalesce(avg_4, m_avg_4) AS avg_4, coalesce(avg_169, m_avg_169) AS avg_169
  FROM raw r JOIN med m USING (area)
  WHERE m_lag_24 IS NOT NULL AND m_lag_168 IS NOT NULL AND m_avg_4 IS NOT NULL AND m_avg_169 IS NOT NULL
)
SELECT area, ts, mw, hour_of_day, day_of_week, month_of_year, week_of_year, is_weekend, lag_1, lag_24, lag_168, avg_4, avg_169 FROM feat
