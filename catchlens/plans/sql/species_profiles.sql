WITH kept AS (
    SELECT x.scientific_name, t.year, t.month, f.english_name_flag AS country, gl.english_name_gear AS gear, g.geom, c.v_catch AS w
    FROM catches c
    JOIN area a USING (id_area)
    JOIN time_dim t USING (id_time)
    JOIN gear_labels gl ON gl.id_gear = c.id_geargroup_atlas
    JOIN flag_labels f ON f.id_flag = c.id_flag_standard
    JOIN species_labels sl ON sl.id_species = c.id_species_standard
    JOIN species s ON s.id_species = c.id_species_standard
    JOIN species_asfis x ON x.x3a_code = s.codesource_species
    JOIN rfmo_areas r ON r.id_origin_institution = c.id_ocean
    JOIN areas_with_geom g ON g.id_area = c.id_area
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch) AND t.year BETWEEN 1946 AND 2014
      AND x.scientific_name IS NOT NULL
), entries AS (
    SELECT scientific_name, 'year' AS section, CAST(year AS VARCHAR) AS entry, w FROM kept
    UNION ALL SELECT scientific_name, 'month', CAST(month AS VARCHAR), w FROM kept
    UNION ALL SELECT scientific_name, 'country', country, w FROM kept
    UNION ALL SELECT scientific_name, 'gear', gear, w FROM kept
    UNION ALL SELECT scientific_name, 'cell', geom, w FROM kept
), summed AS (
    SELECT scientific_name, section, entry, count(*) AS n_records, sum(w) AS catch_weight FROM entries GROUP BY ALL
), scaled AS (
    SELECT *, catch_weight / sum(catch_weight) OVER (PARTITION BY scientific_name, section) AS share,
           min(catch_weight) FILTER (WHERE entry IS NOT NULL) OVER (PARTITION BY scientific_name, section) AS lo,
           max(catch_weight) FILTER (WHERE entry IS NOT NULL) OVER (PARTITION BY scientific_name, section) AS hi
    FROM summed
)
SELECT scientific_name, section, entry, n_records, catch_weight, share,
       CASE WHEN section = 'cell' AND entry IS NOT NULL AND sqrt(lo) <> sqrt(hi)
            THEN CAST(round_even(((1 - 30) / (sqrt(lo) - sqrt(hi))) * sqrt(catch_weight)
                                 + (30 - ((1 - 30) / (sqrt(lo) - sqrt(hi))) * sqrt(hi)), 0) AS INTEGER) END AS color
FROM scaled
