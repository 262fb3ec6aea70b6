SELECT load_id, trim(tac_area_name, ' ') AS area FROM area_load
