WITH facts AS (
  SELECT c.*, s.codesource_species AS species_code
  FROM catches c LEFT JOIN species s ON c.id_species_standard = s.id_species
),
tagged AS (
  SELECT f.*,
    CASE
      WHEN id_area IS NULL OR id_time IS NULL OR id_geargroup_standard IS NULL OR id_geargroup_atlas IS NULL OR id_flag_standard IS NULL OR id_species_standard IS NULL OR id_ocean IS NULL OR id_catchunit IS NULL THEN 'null_key'
      WHEN f.id_area NOT IN (SELECT id_area FROM area WHERE id_area IS NOT NULL)
        OR f.id_area NOT IN (SELECT id_area FROM areas_with_geom WHERE id_area IS NOT NULL)
        OR f.id_time NOT IN (SELECT id_time FROM time_dim WHERE id_time IS NOT NULL)
        OR f.id_geargroup_standard NOT IN (SELECT id_gear FROM gear_labels WHERE id_gear IS NOT NULL)
        OR f.id_geargroup_atlas NOT IN (SELECT id_gear FROM gear_labels WHERE id_gear IS NOT NULL)
        OR f.id_flag_standard NOT IN (SELECT id_flag FROM flag_labels WHERE id_flag IS NOT NULL)
        OR f.id_species_standard NOT IN (SELECT id_species FROM species WHERE id_species IS NOT NULL)
        OR f.id_species_standard NOT IN (SELECT id_species FROM species_labels WHERE id_species IS NOT NULL)
        OR f.species_code IS NULL
        OR f.species_code NOT IN (SELECT x3a_code FROM species_asfis WHERE x3a_code IS NOT NULL)
        OR f.id_ocean NOT IN (SELECT id_origin_institution FROM rfmo_areas WHERE id_origin_institution IS NOT NULL)
        THEN 'unknown_key'
      WHEN f.v_catch IS NULL OR isnan(f.v_catch) OR f.v_catch < 0 THEN 'bad_weight'
      WHEN f.id_catchunit NOT IN (1, 3) THEN 'unit'
    END AS reason
  FROM facts f
)
SELECT id_area, id_time, id_geargroup_standard, id_geargroup_atlas, id_flag_standard, id_species_standard, id_ocean, id_catchunit, v_catch, loaded_at, reason FROM tagged WHERE reason IS NOT NULL
