WITH top AS (
WITH s AS (
WITH kept AS (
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
         f.id_catchunit, f.id_area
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
  WHERE f.id_catchunit IN (1, 3) AND t.year BETWEEN 1946 AND 2014
    AND f.v_catch > 0 AND NOT isnan(f.v_catch)
),
totals AS (
  SELECT year, scientific_name AS scientific_name, sum(catch_weight) AS total
  FROM kept WHERE scientific_name IS NOT NULL GROUP BY 1, 2
),
spine AS (
  SELECT scientific_name, CAST(unnest(range(1946, 2014 + 1)) AS INTEGER) AS year
  FROM (SELECT DISTINCT scientific_name FROM totals)
)
SELECT s.year, s.scientific_name, coalesce(t.total, 0.0) AS catch_weight
FROM spine s
LEFT JOIN totals t ON t.year = s.year AND t.scientific_name = s.scientific_name
),
ranked AS (
  SELECT year, scientific_name, CAST(trunc(round_even(catch_weight, 6)) AS BIGINT) AS tonnes,
         row_number() OVER (PARTITION BY year ORDER BY trunc(round_even(catch_weight, 6)) DESC, scientific_name) AS rank
  FROM s
)
SELECT year, CAST(rank AS INTEGER) AS rank, scientific_name, tonnes FROM ranked WHERE rank <= 11
)
SELECT year, rank, scientific_name || ':' || CAST(tonnes AS VARCHAR) AS label FROM top
