WITH kept AS (
  SELECT year, month, geom AS polygon, gear, flag, species AS species_code,
         species_scientific_name AS scientific_name, value AS catch_weight
  FROM grid_catches
  WHERE year BETWEEN 1946 AND 2014 AND value > 0 AND NOT isnan(value)
),
cells AS (SELECT polygon, count(*) AS freq FROM kept GROUP BY 1),
ext AS (SELECT min(freq) AS lo, max(freq) AS hi FROM cells)
SELECT polygon, freq, CASE WHEN (SELECT lo FROM ext) <> (SELECT hi FROM ext) THEN CAST(round_even(((1 - 30) / (sqrt((SELECT lo FROM ext)) - sqrt((SELECT hi FROM ext)))) * sqrt(freq) + (30 - ((1 - 30) / (sqrt((SELECT lo FROM ext)) - sqrt((SELECT hi FROM ext)))) * sqrt((SELECT hi FROM ext))), 0) AS INTEGER) END AS color FROM cells
