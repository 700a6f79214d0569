WITH star AS (
  SELECT year, scientific_name, sum(catch_weight) AS w FROM (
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
         g.geom AS polygon,
         f.id_catchunit
  FROM catches f
  JOIN area ar ON f.id_area = ar.id_area
  JOIN time_dim t ON f.id_time = t.id_time
  JOIN gear_labels gl ON f.id_geargroup_atlas = gl.id_gear
  JOIN flag_labels fl ON f.id_flag_standard = fl.id_flag
  JOIN species_labels sl ON f.id_species_standard = sl.id_species
  JOIN species s ON f.id_species_standard = s.id_species
  JOIN species_asfis a ON s.codesource_species = a.x3a_code
  JOIN rfmo_areas r ON f.id_ocean = r.id_origin_institution
  JOIN areas_with_geom g ON f.id_area = g.id_area
  WHERE f.id_catchunit IN (1, 3) AND f.v_catch > 0 AND NOT isnan(f.v_catch)
  ) WHERE year IS NOT NULL AND scientific_name IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT year, species_scientific_name AS scientific_name, sum(value) AS w FROM grid_catches
  WHERE value > 0 AND NOT isnan(value) AND year IS NOT NULL AND species_scientific_name IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.year, g.year) AS year, coalesce(s.scientific_name, g.scientific_name) AS scientific_name,
       coalesce(s.w, 0.0) AS star_weight, coalesce(g.w, 0.0) AS grid_weight,
       coalesce(s.w, 0.0) - coalesce(g.w, 0.0) AS difference
FROM star s FULL OUTER JOIN grid g ON s.year = g.year AND s.scientific_name = g.scientific_name
