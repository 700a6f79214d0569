SELECT date_trunc('day', loaded_at) AS day_start, count(*) AS n_rows,
       coalesce(sum(CASE WHEN id_catchunit IN (1, 3) AND NOT isnan(v_catch) THEN v_catch END), 0.0) AS tonnes
FROM catches GROUP BY 1
