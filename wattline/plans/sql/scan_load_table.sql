SELECT * FROM area_load
