-- The links that make up the municipalities' industry profiles.
-- uses: recoded_links, subclass_sections
SELECT id_municipio, secao
FROM recoded_links JOIN subclass_sections USING (cnae_2_subclasse)
WHERE ano = 2021 AND vinculo_ativo_3112 = '1' AND id_municipio IS NOT NULL AND secao IS NOT NULL
