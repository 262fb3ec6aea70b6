SELECT load_id, tac_area_name, interval_start_time, interval_end_time, opr_date, opr_hr, market_run_id, mw FROM area_load
