WITH tonnes AS (
    SELECT c.*, t.year
    FROM catches c LEFT JOIN time_dim t USING (id_time)
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch)
), compared AS (
    SELECT *, median(v_catch) OVER (PARTITION BY id_species_standard, id_geargroup_atlas) AS median_weight,
           v_catch / sum(v_catch) OVER (PARTITION BY id_area, year) AS area_year_share
    FROM tonnes
)
SELECT id_area, id_time, id_geargroup_standard, id_geargroup_atlas, id_flag_standard, id_species_standard, id_ocean,
       id_catchunit, v_catch, loaded_at, year, median_weight, area_year_share
FROM compared WHERE v_catch > 1000 * median_weight
