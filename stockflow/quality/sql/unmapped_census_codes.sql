-- uses: recoded_links
WITH unmapped AS (
    SELECT ano, 'id_municipio' AS nome_coluna, raw_municipio AS chave
    FROM recoded_links WHERE id_municipio IS NULL
    UNION ALL SELECT ano, 'sexo', raw_sexo FROM recoded_links WHERE sexo IS NULL
    UNION ALL SELECT ano, 'raca_cor', raca_cor FROM recoded_links WHERE raca IS NULL
    UNION ALL
    SELECT ano, 'grau_instrucao_apos_2005', grau_instrucao_apos_2005
    FROM recoded_links WHERE grau_instrucao IS NULL
)
SELECT *, EXISTS (FROM code_dictionary d WHERE d.nome_coluna = u.nome_coluna AND d.chave = u.chave)
              AS in_dictionary
FROM (SELECT *, count(*) AS links FROM unmapped GROUP BY ALL) u
