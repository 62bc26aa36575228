-- region_labels: DuckDB statement of the rows the query returns.
SELECT cod_region, CASE cod_region WHEN 1 THEN 'Tarapacá' WHEN 2 THEN 'Antofagasta' WHEN 3 THEN 'Atacama' WHEN 4 THEN 'Coquimbo' WHEN 5 THEN 'Valparaíso' WHEN 6 THEN 'O''Higgins' WHEN 7 THEN 'Maule' WHEN 8 THEN 'Biobío' WHEN 9 THEN 'Araucanía' WHEN 10 THEN 'Los Lagos' WHEN 11 THEN 'Aysén' WHEN 12 THEN 'Magallanes' WHEN 13 THEN 'Metropolitana' WHEN 14 THEN 'Los Ríos' WHEN 15 THEN 'Arica y Parinacota' WHEN 16 THEN 'Ñuble' END AS region, count(*) AS n FROM matricula GROUP BY cod_region
