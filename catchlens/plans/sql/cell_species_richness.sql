WITH kept AS (
  SELECT year, month, geom AS polygon, gear, flag, species AS species_code,
         species_scientific_name AS scientific_name, value AS catch_weight
  FROM grid_catches
  WHERE year BETWEEN 1946 AND 2014 AND value > 0 AND NOT isnan(value)
)
SELECT year, polygon, count(DISTINCT scientific_name) AS n_species,
       count(DISTINCT CASE WHEN species_code <> '' THEN species_code END) AS n_codes,
       sum(catch_weight) AS catch_weight
FROM kept WHERE polygon IS NOT NULL GROUP BY 1, 2
