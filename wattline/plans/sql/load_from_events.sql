WITH ev AS (
  SELECT event_type AS area, CAST(date_trunc('hour', ts) AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts,
         CAST(sum(CAST(round(CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END, 2) AS DECIMAL(38,2))) AS DOUBLE) AS mw
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM ev
