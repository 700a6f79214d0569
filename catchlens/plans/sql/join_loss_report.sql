WITH facts AS (
  SELECT c.*, s.codesource_species AS species_code
  FROM catches c LEFT JOIN species s ON c.id_species_standard = s.id_species
)
SELECT 'area' AS link,
       count(*) FILTER (WHERE f.id_area IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_area IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_area AS k, count(*) AS n FROM area GROUP BY 1) d ON f.id_area = d.k
UNION ALL
SELECT 'geometry' AS link,
       count(*) FILTER (WHERE f.id_area IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_area IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_area AS k, count(*) AS n FROM areas_with_geom GROUP BY 1) d ON f.id_area = d.k
UNION ALL
SELECT 'time' AS link,
       count(*) FILTER (WHERE f.id_time IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_time IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_time AS k, count(*) AS n FROM time_dim GROUP BY 1) d ON f.id_time = d.k
UNION ALL
SELECT 'gear_standard' AS link,
       count(*) FILTER (WHERE f.id_geargroup_standard IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_geargroup_standard IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_gear AS k, count(*) AS n FROM gear_labels GROUP BY 1) d ON f.id_geargroup_standard = d.k
UNION ALL
SELECT 'gear_atlas' AS link,
       count(*) FILTER (WHERE f.id_geargroup_atlas IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_geargroup_atlas IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_gear AS k, count(*) AS n FROM gear_labels GROUP BY 1) d ON f.id_geargroup_atlas = d.k
UNION ALL
SELECT 'flag' AS link,
       count(*) FILTER (WHERE f.id_flag_standard IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_flag_standard IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_flag AS k, count(*) AS n FROM flag_labels GROUP BY 1) d ON f.id_flag_standard = d.k
UNION ALL
SELECT 'species_label' AS link,
       count(*) FILTER (WHERE f.id_species_standard IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_species_standard IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_species AS k, count(*) AS n FROM species_labels GROUP BY 1) d ON f.id_species_standard = d.k
UNION ALL
SELECT 'species' AS link,
       count(*) FILTER (WHERE f.id_species_standard IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_species_standard IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_species AS k, count(*) AS n FROM species GROUP BY 1) d ON f.id_species_standard = d.k
UNION ALL
SELECT 'scientific_name' AS link,
       count(*) FILTER (WHERE f.species_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.species_code IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT x3a_code AS k, count(*) AS n FROM species_asfis GROUP BY 1) d ON f.species_code = d.k
UNION ALL
SELECT 'ocean' AS link,
       count(*) FILTER (WHERE f.id_ocean IS NULL) AS null_keys,
       count(*) FILTER (WHERE f.id_ocean IS NOT NULL AND d.n IS NULL) AS unmatched_keys,
       coalesce(sum(d.n - 1), 0) AS extra_rows
FROM facts f LEFT JOIN (SELECT id_origin_institution AS k, count(*) AS n FROM rfmo_areas GROUP BY 1) d ON f.id_ocean = d.k
