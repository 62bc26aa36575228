-- merger_list_review: listed and observed mergers.
WITH students AS (
  SELECT DISTINCT rbd, sal_run FROM matricula
  WHERE (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) IS NULL AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
    AND sal_run IN (SELECT sal_run FROM matricula_2019 WHERE sal_run IS NOT NULL)
),
listed AS (SELECT DISTINCT rbd, rbd_principal AS rbd_destino FROM fusiones WHERE rbd <> rbd_principal),
found AS (
  SELECT s.rbd, m.rbd AS rbd_destino, count(DISTINCT s.sal_run) AS n
  FROM students s JOIN matricula_2019 m ON m.sal_run = s.sal_run GROUP BY ALL
),
pairs AS (SELECT * FROM listed UNION SELECT rbd, rbd_destino FROM found WHERE rbd <> rbd_destino),
counted AS (
  SELECT p.*, (SELECT count(*) FROM students s WHERE s.rbd = p.rbd) AS estudiantes,
         coalesce((SELECT max(n) FROM found f WHERE f.rbd = p.rbd AND f.rbd_destino = p.rbd_destino), 0) AS trasladados,
         coalesce((SELECT max(n) FROM found f WHERE f.rbd = p.rbd AND f.rbd_destino = p.rbd), 0) AS quedan,
         (p.rbd, p.rbd_destino) IN (SELECT (rbd, rbd_destino) FROM listed) AS is_listed
  FROM pairs p
)
SELECT rbd, rbd_destino, estudiantes, trasladados, quedan,
       CASE WHEN NOT is_listed THEN 'no_listada' WHEN 2 * trasladados > estudiantes THEN 'confirmada' ELSE 'no_observada' END AS estado
FROM counted WHERE is_listed OR 2 * trasladados > estudiantes
