-- parse_update_times: DuckDB statement of the rows the query returns.
SELECT rbd, id_log_cupo, cargado_vitrina, fecha_ultima_actualizacion,
       (CASE WHEN regexp_full_match(fecha_ultima_actualizacion, '\d{4}-\d{2}-\d{2}') THEN try_strptime(fecha_ultima_actualizacion, '%Y-%m-%d') WHEN regexp_full_match(fecha_ultima_actualizacion, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') THEN try_strptime(replace(fecha_ultima_actualizacion, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS actualizado
FROM log_cupo
