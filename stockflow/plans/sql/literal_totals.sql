-- One state's totals per release and key, with wages read literally.
-- uses: waged_movements
SELECT feed, release_month, ano_mes, id_municipio, grau_instrucao, raca, sexo, movimentacao,
       count(*) AS records,
       coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo_movimentacao,
       coalesce(sum(wage_literal), 0)::DECIMAL(28, 2) AS salario
FROM waged_movements
WHERE sigla_uf = 33 AND release_month BETWEEN 202201 AND 202410
GROUP BY ALL
