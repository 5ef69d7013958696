-- uses: waged_movements
SELECT feed, release_month, sigla_uf, ano_mes, id_municipio, grau_instrucao, raca, sexo,
       movimentacao, count(*) AS records,
       coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo_movimentacao,
       coalesce(sum(wage), 0)::DECIMAL(28, 2) AS salario
FROM waged_movements
GROUP BY ALL
