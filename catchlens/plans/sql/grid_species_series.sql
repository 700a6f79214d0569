WITH kept AS (
  SELECT year, month, geom AS polygon, gear, flag, species AS species_code,
         species_scientific_name AS scientific_name, value AS catch_weight
  FROM grid_catches
  WHERE year BETWEEN 1946 AND 2014 AND value > 0 AND NOT isnan(value)
),
totals AS (
  SELECT year, scientific_name AS scientific_name, sum(catch_weight) AS total
  FROM kept WHERE scientific_name IS NOT NULL GROUP BY 1, 2
),
spine AS (
  SELECT scientific_name, CAST(unnest(range(1946, 2014 + 1)) AS INTEGER) AS year
  FROM (SELECT DISTINCT scientific_name FROM totals)
)
SELECT s.year, s.scientific_name, coalesce(t.total, 0.0) AS catch_weight
FROM spine s
LEFT JOIN totals t ON t.year = s.year AND t.scientific_name = s.scientific_name
