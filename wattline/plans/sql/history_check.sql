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
)
SELECT area, CAST(n_rows AS INTEGER) AS n_rows,
       (m_lag_24 IS NOT NULL AND m_lag_168 IS NOT NULL AND m_avg_4 IS NOT NULL AND m_avg_169 IS NOT NULL) AS ready
FROM med
