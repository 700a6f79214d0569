"""DataFrame operators: star join, aggregations, series, heat map, geometry, quality checks."""
