WITH located AS (
    SELECT t.year, f.codesource_flag AS flag, s.codesource_species AS species, a.geom AS polygon, c.v_catch AS w
    FROM catches c
    JOIN time_dim t ON t.id_time = c.id_time AND t.year IS NOT NULL
    JOIN flag_labels f ON f.id_flag = c.id_flag_standard
    JOIN species s ON s.id_species = c.id_species_standard
    JOIN areas_with_geom a ON a.id_area = c.id_area AND a.geom IS NOT NULL
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch)
), nominal AS (
    SELECT t.year, f.codesource_flag AS flag, s.codesource_species AS species, sum(c.v_catch) AS n
    FROM total_catches c
    JOIN time_dim t ON t.id_time = c.id_time AND t.year IS NOT NULL
    JOIN flag_labels f ON f.id_flag = c.id_flag_standard
    JOIN species s ON s.id_species = c.id_species_standard
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch)
    GROUP BY ALL
), strata AS (
    SELECT year, flag, species, sum(w) AS l FROM located GROUP BY ALL
), raised AS (
    SELECT located.year, located.species, polygon, w, w * coalesce(n / l, 1) AS r
    FROM located JOIN strata USING (year, flag, species) LEFT JOIN nominal USING (year, flag, species)
    UNION ALL
    SELECT year, species, NULL, 0, n FROM nominal ANTI JOIN strata USING (year, flag, species)
)
SELECT year, species, polygon, sum(w)::DOUBLE AS located_weight, sum(r) AS raised_weight FROM raised GROUP BY ALL
