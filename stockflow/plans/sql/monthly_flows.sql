-- uses: counted_movements
SELECT ano_mes // 100 AS ano, ano_mes % 100 AS mes, id_municipio, grau_instrucao, raca, sexo,
       sum(admitido)::BIGINT AS admitido, sum(demitido)::BIGINT AS demitido,
       sum(admitido + demitido)::BIGINT AS saldo
FROM counted_movements
WHERE sigla_uf = 33
GROUP BY ALL
