-- The distinct counts that the breadth sketches estimate.
-- uses: signed_movements
SELECT DISTINCT sigla_uf, ano_mes, count(*) OVER one_month AS hires,
       count(DISTINCT market) OVER one_month AS markets,
       count(DISTINCT market) OVER one_year AS markets_12_months
FROM (SELECT *, id_municipio || '|' || secao || '|' || ocupacao AS market FROM signed_movements)
WHERE feed <> 'exc' AND saldo_movimentacao = 1 AND has_valid_month AND market IS NOT NULL
WINDOW one_month AS (PARTITION BY sigla_uf, ano_mes),
       one_year AS (PARTITION BY sigla_uf ORDER BY ano_mes RANGE 99 PRECEDING)
