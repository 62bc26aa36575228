-- regular_education_records: DuckDB statement of the rows the query returns.
SELECT sal_run, rbd, cod_ens, cod_gra FROM matricula WHERE cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
