-- uses: waged_movements
SELECT ano_mes, id_municipio, grau_instrucao, raca, sexo, movimentacao,
       coalesce(sum(weight * saldo_movimentacao), 0)::BIGINT AS saldo,
       coalesce(sum(weight * wage), 0)::DECIMAL(28, 2) AS salario
FROM waged_movements
WHERE sigla_uf = 33 AND release_month BETWEEN 202201 AND 202410
  AND has_valid_month AND ano_mes BETWEEN 202201 AND 202410
GROUP BY ALL
