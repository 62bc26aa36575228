-- administration_labels: DuckDB statement of the rows the query returns.
SELECT tipo_dependencia, CASE tipo_dependencia WHEN 1 THEN 'Municipal' WHEN 2 THEN 'Municipal' WHEN 3 THEN 'Part. Subvencionado' WHEN 4 THEN 'Part. Pagado' WHEN 5 THEN 'Adm. Delegada' WHEN 6 THEN 'Slep' END AS dependencia, count(*) AS n FROM matricula GROUP BY tipo_dependencia
