SELECT load_id, tac_area_name, interval_start_time, market_run_id, mw FROM area_load WHERE tac_area_name = 'VALLEY GRID-TAC'
