-- seat_text_audit: DuckDB statement of the rows the query returns.
SELECT total_cupos, (CASE WHEN regexp_full_match(total_cupos, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(total_cupos AS DOUBLE) END) AS cupos,
       CASE WHEN (CASE WHEN regexp_full_match(total_cupos, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(total_cupos AS DOUBLE) END) > 0 THEN CAST(trunc((CASE WHEN regexp_full_match(total_cupos, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(total_cupos AS DOUBLE) END)) AS BIGINT) END AS seats_out,
       count(*) AS n_lines
FROM ficha_cupo GROUP BY total_cupos
