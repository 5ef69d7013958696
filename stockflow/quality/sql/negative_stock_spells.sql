-- uses: stock_panel_national
WITH marked AS (
    SELECT *, ano * 100 + mes AS ano_mes,
           count(*) FILTER (estoque >= 0) OVER (
               PARTITION BY id_municipio, grau_instrucao, raca, sexo ORDER BY ano, mes) AS spell
    FROM stock_panel_national
)
SELECT id_municipio, grau_instrucao, raca, sexo,
       min(ano_mes) AS first_month, max(ano_mes) AS last_month, count(*)::INT AS months,
       min(estoque) AS lowest_stock, first(ano_mes ORDER BY estoque, ano_mes) AS lowest_month,
       max(ano_mes) = 202410 AS ongoing
FROM marked WHERE estoque < 0
GROUP BY id_municipio, grau_instrucao, raca, sexo, spell
