SELECT id_area, id_time, id_geargroup_standard, id_geargroup_atlas, id_flag_standard, id_species_standard, id_ocean, id_catchunit, CASE WHEN isnan(v_catch) THEN NULL ELSE v_catch END AS v_catch, loaded_at FROM catches
