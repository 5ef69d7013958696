-- What ingesting the feeds gives, if `movements` holds the records of the sound archives.
-- uses: waged_movements
SELECT feed, release_month, ano_mes, id_municipio, grau_instrucao, raca, sexo, movimentacao,
       coalesce(sum(saldo_movimentacao), 0)::BIGINT AS saldo_movimentacao,
       coalesce(sum(wage), 0)::DECIMAL(28, 2) AS salario,
       coalesce(sum(wage_literal), 0)::DECIMAL(28, 2) AS salario_literal
FROM waged_movements WHERE sigla_uf = 33 AND release_month BETWEEN 202201 AND 202410
GROUP BY ALL
