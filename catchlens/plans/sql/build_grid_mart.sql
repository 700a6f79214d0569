SELECT t.year, t.month, g.geom, gl.codesource_gear AS gear, fl.codesource_flag AS flag,
       s.codesource_species AS species, a.scientific_name AS species_scientific_name,
       sum(CASE WHEN isnan(f.v_catch) THEN NULL ELSE f.v_catch END) AS value, count(*) AS n_records
FROM catches f
JOIN time_dim t ON f.id_time = t.id_time
JOIN areas_with_geom g ON f.id_area = g.id_area AND g.geom IS NOT NULL
JOIN gear_labels gl ON f.id_geargroup_atlas = gl.id_gear
JOIN flag_labels fl ON f.id_flag_standard = fl.id_flag
JOIN species s ON f.id_species_standard = s.id_species
LEFT JOIN species_asfis a ON s.codesource_species = a.x3a_code
WHERE f.id_catchunit IN (1, 3)
GROUP BY 1, 2, 3, 4, 5, 6, 7
