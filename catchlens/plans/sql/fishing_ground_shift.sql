WITH kept AS (
    SELECT x.scientific_name, g.geom AS polygon, t.year >= 2010 AS late, c.v_catch AS w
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
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch) AND t.year BETWEEN 2005 AND 2014
      AND x.scientific_name IS NOT NULL AND g.geom IS NOT NULL
), cells AS (
    SELECT scientific_name, polygon, coalesce(sum(w) FILTER (WHERE NOT late), 0) AS weight_before,
           coalesce(sum(w) FILTER (WHERE late), 0) AS weight_after
    FROM kept GROUP BY ALL
)
SELECT *, weight_before / nullif(sum(weight_before) OVER (PARTITION BY scientific_name), 0) AS share_before,
       weight_after / nullif(sum(weight_after) OVER (PARTITION BY scientific_name), 0) AS share_after
FROM cells
