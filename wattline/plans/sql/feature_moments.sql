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
)
SELECT area, 'hour_of_day' AS feature, CAST(sum(CAST(hour_of_day AS DECIMAL(38,6))) AS DOUBLE) / count(hour_of_day) AS mean, stddev_samp(hour_of_day) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'day_of_week' AS feature, CAST(sum(CAST(day_of_week AS DECIMAL(38,6))) AS DOUBLE) / count(day_of_week) AS mean, stddev_samp(day_of_week) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'month_of_year' AS feature, CAST(sum(CAST(month_of_year AS DECIMAL(38,6))) AS DOUBLE) / count(month_of_year) AS mean, stddev_samp(month_of_year) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'week_of_year' AS feature, CAST(sum(CAST(week_of_year AS DECIMAL(38,6))) AS DOUBLE) / count(week_of_year) AS mean, stddev_samp(week_of_year) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'is_weekend' AS feature, CAST(sum(CAST(is_weekend AS DECIMAL(38,6))) AS DOUBLE) / count(is_weekend) AS mean, stddev_samp(is_weekend) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'lag_1' AS feature, CAST(sum(CAST(lag_1 AS DECIMAL(38,6))) AS DOUBLE) / count(lag_1) AS mean, stddev_samp(lag_1) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'lag_24' AS feature, CAST(sum(CAST(lag_24 AS DECIMAL(38,6))) AS DOUBLE) / count(lag_24) AS mean, stddev_samp(lag_24) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'lag_168' AS feature, CAST(sum(CAST(lag_168 AS DECIMAL(38,6))) AS DOUBLE) / count(lag_168) AS mean, stddev_samp(lag_168) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'avg_4' AS feature, CAST(sum(CAST(avg_4 AS DECIMAL(38,6))) AS DOUBLE) / count(avg_4) AS mean, stddev_samp(avg_4) AS std FROM feat GROUP BY area
UNION ALL
SELECT area, 'avg_169' AS feature, CAST(sum(CAST(avg_169 AS DECIMAL(38,6))) AS DOUBLE) / count(avg_169) AS mean, stddev_samp(avg_169) AS std FROM feat GROUP BY area
