-- The stocks that raking starts from.
-- uses: stock_panel_national
SELECT id_municipio, grau_instrucao, raca, sexo, estoque
FROM stock_panel_national WHERE ano = 2024 AND mes = 10
