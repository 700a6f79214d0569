WITH rec AS (
  SELECT r.english_name_ocean AS ocean,
         t.year, t.month,
         CAST(t.month AS VARCHAR) || ' - ' || t.month_name AS month_label,
         t.month_name,
         gl.codesource_gear AS gear_code, gl.english_name_gear AS gear,
         s.codesource_species AS target_species_code,
         a.scientific_name, a.family,
         CASE WHEN isnan(f.v_catch) THEN NULL ELSE f.v_catch END AS catch_weight,
         a.scientific_name || ' - ' || s.codesource_species AS species_label,
         s.codesource_species AS species_code,
         fl.codesource_flag AS country_code, fl.english_name_flag AS country,
         f.id_catchunit
  FROM catches f
  JOIN area ar ON f.id_area = ar.id_area
  JOIN time_dim t ON f.id_time = t.id_time
  JOIN gear_labels gl ON f.id_geargroup_standard = gl.id_gear
  JOIN flag_labels fl ON f.id_flag_standard = fl.id_flag
  JOIN species_labels sl ON f.id_species_standard = sl.id_species
  JOIN species s ON f.id_species_standard = s.id_species
  JOIN species_asfis a ON s.codesource_species = a.x3a_code
  JOIN rfmo_areas r ON f.id_ocean = r.id_origin_institution
  WHERE f.id_catchunit IN (1, 3) AND t.year BETWEEN 1946 AND 2014
)
SELECT country, CASE WHEN count(*) = count(catch_weight) THEN sum(catch_weight) END AS catch_weight FROM rec WHERE country IS NOT NULL GROUP BY 1
