SELECT 'area' AS dimension, CAST(id_area AS VARCHAR) AS key_value, count(*) AS copies FROM area
WHERE id_area IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'areas_with_geom' AS dimension, CAST(id_area AS VARCHAR) AS key_value, count(*) AS copies FROM areas_with_geom
WHERE id_area IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'time_dim' AS dimension, CAST(id_time AS VARCHAR) AS key_value, count(*) AS copies FROM time_dim
WHERE id_time IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'gear_labels' AS dimension, CAST(id_gear AS VARCHAR) AS key_value, count(*) AS copies FROM gear_labels
WHERE id_gear IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'flag_labels' AS dimension, CAST(id_flag AS VARCHAR) AS key_value, count(*) AS copies FROM flag_labels
WHERE id_flag IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'species' AS dimension, CAST(id_species AS VARCHAR) AS key_value, count(*) AS copies FROM species
WHERE id_species IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'species_labels' AS dimension, CAST(id_species AS VARCHAR) AS key_value, count(*) AS copies FROM species_labels
WHERE id_species IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'species_asfis' AS dimension, CAST(x3a_code AS VARCHAR) AS key_value, count(*) AS copies FROM species_asfis
WHERE x3a_code IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'rfmo_areas' AS dimension, CAST(id_origin_institution AS VARCHAR) AS key_value, count(*) AS copies FROM rfmo_areas
WHERE id_origin_institution IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
