SELECT t.year, f.id_catchunit, count(*) AS n_rows,
       sum(CASE WHEN isnan(f.v_catch) THEN NULL ELSE f.v_catch END) AS weight,
       count(*) FILTER (WHERE f.v_catch IS NULL OR isnan(f.v_catch)) AS bad_weights
FROM catches f LEFT JOIN time_dim t ON f.id_time = t.id_time
GROUP BY 1, 2
