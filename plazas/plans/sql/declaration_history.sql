-- declaration_history: DuckDB statement of the rows the query returns.
WITH pub AS (SELECT DISTINCT id_log_cupo FROM log_cupo WHERE cargado_vitrina = 1 AND id_log_cupo IS NOT NULL)
SELECT rbd, count(DISTINCT id_log_cupo) AS declaraciones,
       count(DISTINCT CASE WHEN id_log_cupo IN (SELECT id_log_cupo FROM pub) THEN id_log_cupo END) AS publicadas,
       max(CASE WHEN id_log_cupo IN (SELECT id_log_cupo FROM pub) THEN id_log_cupo END) AS ultima_publicada,
       count(*) AS lineas
FROM ficha_cupo GROUP BY rbd
