-- The rows that the wage model learns from, up to 202312, and predicts afterwards.
-- uses: waged_movements
SELECT release_month, sigla_uf, id_municipio, grau_instrucao, raca, sexo, secao, ocupacao, idade,
       horas, ln(if(wage BETWEEN 300 AND 200000, wage, NULL)) AS log_wage
FROM waged_movements WHERE feed = 'mov' AND saldo_movimentacao = 1
