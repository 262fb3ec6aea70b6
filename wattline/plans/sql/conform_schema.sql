SELECT load_id, tac_area_name AS area, interval_start_time AS ts,
       CASE WHEN isnan(mw) THEN NULL ELSE mw END AS mw, market_run_id
FROM area_load WHERE interval_start_time IS NOT NULL
