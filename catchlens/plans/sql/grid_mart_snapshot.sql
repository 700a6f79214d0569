SELECT year, month, geom, gear, flag, species, species_scientific_name,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM grid_catches
