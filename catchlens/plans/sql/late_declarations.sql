SELECT t.year, count(*) AS n_rows,
       count(*) FILTER (WHERE f.loaded_at >= make_timestamp(t.year + 2, 1, 1, 0, 0, 0)) AS n_late,
       coalesce(sum(CASE WHEN f.loaded_at >= make_timestamp(t.year + 2, 1, 1, 0, 0, 0) AND f.id_catchunit IN (1, 3) AND NOT isnan(f.v_catch) THEN f.v_catch END), 0.0) AS late_weight,
       max(f.loaded_at) AS max_loaded_at
FROM catches f JOIN time_dim t ON f.id_time = t.id_time
WHERE t.year IS NOT NULL GROUP BY 1
