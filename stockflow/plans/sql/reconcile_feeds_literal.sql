-- uses: complete_grid, literal_totals
SELECT m.* EXCLUDE (saldo_movimentacao, salario),
       m.saldo_movimentacao + coalesce(f.saldo_movimentacao, 0)
           - coalesce(e.saldo_movimentacao, 0) AS saldo,
       (m.salario + coalesce(f.salario, 0) - coalesce(e.salario, 0))::DECIMAL(28, 2) AS salario
FROM complete_grid m
LEFT JOIN (SELECT * FROM literal_totals WHERE feed = 'fora') f
       ON m.ano_mes IS NOT DISTINCT FROM f.ano_mes
      AND m.id_municipio IS NOT DISTINCT FROM f.id_municipio
      AND m.grau_instrucao IS NOT DISTINCT FROM f.grau_instrucao
      AND m.raca IS NOT DISTINCT FROM f.raca
      AND m.sexo IS NOT DISTINCT FROM f.sexo
      AND m.movimentacao IS NOT DISTINCT FROM f.movimentacao
LEFT JOIN (SELECT * FROM literal_totals WHERE feed = 'exc') e
       ON m.ano_mes IS NOT DISTINCT FROM e.ano_mes
      AND m.id_municipio IS NOT DISTINCT FROM e.id_municipio
      AND m.grau_instrucao IS NOT DISTINCT FROM e.grau_instrucao
      AND m.raca IS NOT DISTINCT FROM e.raca
      AND m.sexo IS NOT DISTINCT FROM e.sexo
      AND m.movimentacao IS NOT DISTINCT FROM e.movimentacao
