-- merger_fanout_schools: DuckDB statement of the rows the query returns.
SELECT rbd, count(*) AS n_rows, count(DISTINCT rbd_principal) AS n_successors,
       bool_or(rbd_principal IS NULL) AS has_null_successor
FROM fusiones GROUP BY rbd HAVING count(*) >= 2
