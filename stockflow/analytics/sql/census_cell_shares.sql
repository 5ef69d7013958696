-- uses: recoded_links
SELECT id_municipio, grau_instrucao, raca, sexo, count(*) AS estoque,
       (sum(count(*)) OVER ())::BIGINT AS total_links, estoque / total_links AS share
FROM recoded_links WHERE ano = 2021 AND vinculo_ativo_3112 = '1'
GROUP BY id_municipio, grau_instrucao, raca, sexo
