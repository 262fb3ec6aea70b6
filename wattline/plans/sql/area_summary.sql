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
),
raw AS (
  SELECT load_id, area, ts, mw,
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
  FROM w
  WINDOW o AS (PARTITION BY area ORDER BY ts, mw NULLS FIRST, load_id),
         f4 AS (PARTITION BY area ORDER BY ts, mw NULLS FIRST, load_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         f169 AS (PARTITION BY area ORDER BY ts, mw NULLS FIRST, load_id ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
),
med AS (
  SELECT area,
         quantile_disc(lag_24, 0.5) AS m_lag_24, quantile_disc(lag_168, 0.5) AS m_lag_168,
         quantile_disc(avg_4, 0.5) AS m_avg_4, quantile_disc(avg_169, 0.5) AS m_avg_169,
         count(*) AS n_rows
  FROM raw GROUP BY area
),
feat AS (
  SELECT r.load_id, r.area, r.ts, r.mw, hour_of_day, day_of_week, month_of_year, week_of_year, is_weekend,
         coalesce(lag_1, mw) AS lag_1,
         coalesce(lag_24, m_lag_24) AS lag_24, coalesce(lag_168, m_lag_168) AS lag_168,
         coalesce(avg_4, m_avg_4) AS avg_4, coalesce(avg_169, m_avg_169) AS avg_169
  FROM raw r JOIN med m USING (area)
  WHERE m_lag_24 IS NOT NULL AND m_lag_168 IS NOT NULL AND m_avg_4 IS NOT NULL AND m_avg_169 IS NOT NULL
),
z AS (
  SELECT load_id, area, ts, hour_of_day, day_of_week, month_of_year, week_of_year, is_weekend, lag_1, lag_24, lag_168, avg_4, avg_169,
         CASE WHEN stddev_samp(lag_1) OVER a IS NOT NULL AND stddev_samp(lag_1) OVER a <> 0 THEN (lag_1 - CAST(sum(CAST(lag_1 AS DECIMAL(38,6))) OVER a AS DOUBLE) / count(lag_1) OVER a) / stddev_samp(lag_1) OVER a ELSE 0.0 END AS z_lag_1,
         CASE WHEN stddev_samp(hour_of_day) OVER a IS NOT NULL AND stddev_samp(hour_of_day) OVER a <> 0 THEN (hour_of_day - CAST(sum(CAST(hour_of_day AS DECIMAL(38,6))) OVER a AS DOUBLE) / count(hour_of_day) OVER a) / stddev_samp(hour_of_day) OVER a ELSE 0.0 END AS z_hour_of_day,
         CASE WHEN stddev_samp(avg_4) OVER a IS NOT NULL AND stddev_samp(avg_4) OVER a <> 0 THEN (avg_4 - CAST(sum(CAST(avg_4 AS DECIMAL(38,6))) OVER a AS DOUBLE) / count(avg_4) OVER a) / stddev_samp(avg_4) OVER a ELSE 0.0 END AS z_avg_4
  FROM feat WINDOW a AS (PARTITION BY area)
),
scored AS (
  SELECT load_id, area, ts,
         (CASE WHEN z_lag_1 <= 0.25 THEN 1100e0 ELSE 1300e0 END)
         + 0.1e0 * (CASE WHEN z_hour_of_day <= 0.5 THEN -50e0 WHEN z_avg_4 <= 1.25 THEN 25e0 ELSE 85e0 END) AS prediction
  FROM z
  WHERE hour_of_day IS NOT NULL AND day_of_week IS NOT NULL AND month_of_year IS NOT NULL AND week_of_year IS NOT NULL AND is_weekend IS NOT NULL AND lag_1 IS NOT NULL AND lag_24 IS NOT NULL AND lag_168 IS NOT NULL AND avg_4 IS NOT NULL AND avg_169 IS NOT NULL
),
tail AS (
  SELECT b.load_id, b.area, b.ts AS time, b.mw AS "MW"
  FROM b JOIN (SELECT area, max(ts) AS latest FROM b GROUP BY area) l USING (area)
  WHERE b.ts > l.latest - INTERVAL 24 HOURS
),
summary AS (
  SELECT h.area, h.first_prediction_mw, c.chart_date, c.hours, c.loads
  FROM (SELECT area, CAST(round(arg_min(prediction, (ts, load_id))) AS BIGINT) AS first_prediction_mw
        FROM scored GROUP BY area) h
  JOIN (SELECT area, CAST(min(time) AT TIME ZONE 'America/Los_Angeles' AS DATE) AS chart_date,
               list(CAST(hour(time AT TIME ZONE 'America/Los_Angeles') AS INTEGER) ORDER BY time, load_id) AS hours,
               list("MW" ORDER BY time, load_id) AS loads
        FROM tail GROUP BY area) c USING (area)
)
SELECT * FROM summary
