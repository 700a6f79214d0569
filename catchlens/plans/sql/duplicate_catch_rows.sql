SELECT id_area, id_time, id_geargroup_standard, id_geargroup_atlas, id_flag_standard, id_species_standard, id_ocean, id_catchunit, v_catch, loaded_at, count(*) AS copies
FROM catches GROUP BY ALL HAVING count(*) > 1
