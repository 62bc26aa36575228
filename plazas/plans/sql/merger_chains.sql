-- merger_chains: DuckDB statement of the rows the query returns.
SELECT DISTINCT f.rbd, f.rbd_principal,
       (SELECT count(DISTINCT g.rbd_principal) FROM fusiones g WHERE g.rbd = f.rbd_principal) AS n_next
FROM fusiones f
WHERE f.rbd_principal IS NOT NULL AND f.rbd_principal <> f.rbd AND f.rbd_principal IN (SELECT rbd FROM fusiones)
