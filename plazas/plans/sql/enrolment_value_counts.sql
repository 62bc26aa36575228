-- enrolment_value_counts: DuckDB statement of the rows the query returns.
SELECT cod_ens, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, cod_ens) AS INTEGER) AS rank
FROM matricula WHERE cod_ens IS NOT NULL GROUP BY cod_ens
