-- check_school_keys: DuckDB statement of the rows the query returns.
SELECT rbd, count(*) AS n FROM coles GROUP BY rbd HAVING count(*) > 1
