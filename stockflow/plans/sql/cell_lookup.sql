-- uses: stock_panel
SELECT * FROM stock_panel
WHERE ano = 2024 AND mes = 8
  AND id_municipio = 330010 AND grau_instrucao = 1 AND raca = 1 AND sexo = 1
