SELECT load_id, trim(tac_area_name, ' ') AS area, interval_start_time, market_run_id, mw FROM area_load WHERE trim(tac_area_name, ' ') = 'VALLEY GRID-TAC'
