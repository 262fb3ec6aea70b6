WITH ev AS (
  SELECT event_type AS area, CAST(date_trunc('hour', ts) AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts,
         CAST(sum(CAST(round(CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END, 2) AS DECIMAL(38,2))) AS DOUBLE) AS mw
  FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT a.area, unnest(generate_series((SELECT min(ts) FROM ev), (SELECT max(ts) FROM ev), INTERVAL 1 HOUR)) AS ts
  FROM (SELECT DISTINCT area FROM ev) a
)
SELECT g.area, g.ts, CASE WHEN ev.area IS NULL THEN 0.0 ELSE ev.mw END AS mw FROM g LEFT JOIN ev USING (area, ts)
