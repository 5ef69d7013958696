-- uses: stock_panel_national, recoded_links
WITH sides AS (
    SELECT id_municipio, grau_instrucao, raca, sexo, 'panel' AS side, estoque
    FROM stock_panel_national WHERE ano = 2022 AND mes = 12
    UNION ALL
    SELECT id_municipio, grau_instrucao, raca, sexo, 'census', 1
    FROM recoded_links WHERE ano = 2022 AND vinculo_ativo_3112 = '1'
)
SELECT id_municipio, grau_instrucao, raca, sexo,
       sum(if(side = 'panel', estoque, 0))::BIGINT AS panel_stock,
       sum(if(side = 'census', estoque, 0))::BIGINT AS census_stock,
       panel_stock - census_stock AS gap,
       if(count(DISTINCT side) = 2, 'both', min(side)) AS found_in
FROM sides
GROUP BY id_municipio, grau_instrucao, raca, sexo
