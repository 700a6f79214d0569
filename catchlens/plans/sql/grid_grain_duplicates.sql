WITH per_row AS (
  SELECT year, month, geom, gear, flag, species, species_scientific_name, value, count(*) AS copies
  FROM grid_catches GROUP BY ALL
)
SELECT year, month, geom, gear, flag, species, species_scientific_name,
       CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies) - count(*) AS BIGINT) AS identical_rows,
       sum(CASE WHEN isnan(value) THEN NULL ELSE value * copies END) AS value
FROM per_row GROUP BY year, month, geom, gear, flag, species, species_scientific_name HAVING sum(copies) >= 2
