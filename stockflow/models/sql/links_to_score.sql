-- The links of the next census that get a separation risk, and how they turned out.
SELECT sigla_uf, grau_instrucao_apos_2005, cnae_2_subclasse, idade,
       vinculo_ativo_3112 = '0' AS ended
FROM census_links WHERE ano = 2022 AND vinculo_ativo_3112 IN ('0', '1')
