-- The municipalities and months that get a forecast, with their outcome and the year before.
SELECT id_municipio, m::INT AS ano_mes, count(*) FILTER (h.ano_mes = m) AS actual,
       count(*) FILTER (h.ano_mes = m - 100 AND release_month <= 202312) AS last_year
FROM movements h, range(202401, 202413) AS months(m)
WHERE feed = 'mov' AND saldo_movimentacao = 1 AND id_municipio IS NOT NULL
  AND h.ano_mes % 100 BETWEEN 1 AND 12
GROUP BY id_municipio, m
HAVING bool_or(h.ano_mes BETWEEN 202101 AND 202312 AND release_month <= 202312)
