WITH facts AS (
    SELECT true AS nominal, * FROM total_catches UNION ALL SELECT false, * FROM catches
), kept AS (
    SELECT c.nominal, t.year, t.month, f.codesource_flag AS flag, s.codesource_species AS species, c.v_catch AS w
    FROM facts c
    JOIN time_dim t ON t.id_time = c.id_time AND t.year IS NOT NULL
    JOIN flag_labels f ON f.id_flag = c.id_flag_standard
    JOIN species s ON s.id_species = c.id_species_standard
    WHERE c.id_catchunit IN (1, 3) AND c.v_catch > 0 AND NOT isnan(c.v_catch)
), own AS (
    SELECT flag, species, month, sum(w) / sum(sum(w)) OVER (PARTITION BY flag, species) AS share
    FROM kept WHERE NOT nominal AND month IS NOT NULL GROUP BY flag, species, month
), overall AS (
    SELECT species, month, sum(w) / sum(sum(w)) OVER (PARTITION BY species) AS share
    FROM kept WHERE NOT nominal AND month IS NOT NULL GROUP BY species, month
), yearly AS (
    SELECT year, flag, species, sum(w) AS w FROM kept WHERE nominal AND month IS NULL GROUP BY ALL
), parts AS (
    SELECT year, flag, species, month, w AS monthly, 0 AS shared FROM kept WHERE nominal AND month IS NOT NULL
    UNION ALL
    SELECT year, flag, species, month, 0, w * share FROM yearly JOIN own USING (flag, species)
    UNION ALL
    SELECT year, flag, species, overall.month, 0, w * share
    FROM yearly ANTI JOIN own USING (flag, species) JOIN overall USING (species)
    UNION ALL
    SELECT year, flag, species, NULL, 0, w FROM yearly ANTI JOIN overall USING (species)
)
SELECT year, flag, species, month, sum(monthly)::DOUBLE AS monthly_weight, sum(shared)::DOUBLE AS shared_weight
FROM parts GROUP BY ALL
