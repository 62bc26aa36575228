-- offer_pairs: DuckDB statement of the rows the query returns.
SELECT DISTINCT rbd AS rbd_2019, cod_nivel AS cod_nivel_2019 FROM oferta_test
