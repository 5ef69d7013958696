-- The states and months that get a nowcast, with their known and their final late filings.
-- uses: signed_movements
WITH dated AS (
    SELECT *, feed = 'fora' AND release_month - ano_mes BETWEEN 0 AND 100 AS is_late
    FROM signed_movements WHERE sigla_uf IS NOT NULL AND has_valid_month
)
SELECT sigla_uf, m::INT AS ano_mes,
       count(*) FILTER (is_late AND dated.ano_mes = m AND release_month <= 202312) AS known,
       count(*) FILTER (is_late AND dated.ano_mes = m) AS actual
FROM dated, range(202301, 202313) AS months(m)
GROUP BY sigla_uf, m
HAVING min(release_month) <= 202312
