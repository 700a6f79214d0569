SELECT DISTINCT species AS name, species_scientific_name AS scientific_name, species_scientific_name AS id
FROM grid_catches WHERE species IS NOT NULL AND species <> ''
