-- enrolment_by_school: DuckDB statement of the rows the query returns.
SELECT rbd, count(*) AS registros, count(DISTINCT sal_run) AS estudiantes,
       rbd IN (SELECT rbd FROM coles) AS participa,
       count(*) / (SELECT count(*) FROM matricula) AS share
FROM matricula GROUP BY rbd
