-- orphan_declaration_lines: DuckDB statement of the rows the query returns.
SELECT rbd, id_log_cupo, count(*) AS n_lines FROM ficha_cupo f
WHERE id_log_cupo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM log_cupo l WHERE l.id_log_cupo = f.id_log_cupo)
GROUP BY ALL
