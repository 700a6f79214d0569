WITH kept AS (
  SELECT year, month, geom AS polygon, gear, flag, species AS species_code,
         species_scientific_name AS scientific_name, value AS catch_weight
  FROM grid_catches
  WHERE year BETWEEN 1946 AND 2014 AND value > 0 AND NOT isnan(value)
),
cells AS (
  SELECT year, polygon, sum(catch_weight) AS catch_weight
  FROM kept WHERE polygon IS NOT NULL GROUP BY 1, 2
),
ext AS (SELECT year, min(catch_weight) AS lo, max(catch_weight) AS hi FROM cells GROUP BY 1)
SELECT c.year, c.polygon, c.catch_weight, CASE WHEN e.lo <> e.hi THEN CAST(round_even(((1 - 30) / (sqrt(e.lo) - sqrt(e.hi))) * sqrt(c.catch_weight) + (30 - ((1 - 30) / (sqrt(e.lo) - sqrt(e.hi))) * sqrt(e.hi)), 0) AS INTEGER) END AS color
FROM cells c JOIN ext e ON c.year = e.year
