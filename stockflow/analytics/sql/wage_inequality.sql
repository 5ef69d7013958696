-- uses: paid_hires
WITH ranked AS (
    SELECT id_municipio, ano, wage,
           row_number() OVER (PARTITION BY id_municipio, ano ORDER BY wage) AS place,
           count(*) OVER (PARTITION BY id_municipio, ano) AS hires
    FROM paid_hires
)
SELECT id_municipio, ano, hires,
       min(wage) FILTER (place * 10 >= hires) AS p10,
       min(wage) FILTER (place * 2 >= hires) AS p50,
       min(wage) FILTER (place * 10 >= hires * 9) AS p90,
       sum((2 * place - hires - 1) * wage)::DOUBLE / (hires * sum(wage)::DOUBLE) AS gini
FROM ranked
GROUP BY id_municipio, ano, hires
