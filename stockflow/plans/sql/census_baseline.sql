-- uses: recoded_links
SELECT ano, id_municipio, grau_instrucao, raca, sexo, count(*) AS estoque
FROM recoded_links
WHERE ano = 2021 AND sigla_uf = 'RJ' AND vinculo_ativo_3112 = '1'
GROUP BY ALL
