-- uses: subclass_sections
WITH descriptions AS (
    SELECT secao, replace(descricao_secao, repeat(chr(65533), 2) || 'gua', 'Água') AS description,
           count(*) AS mentions
    FROM industry_directory WHERE descricao_secao IS NOT NULL
    GROUP BY ALL
),
labelled AS (
    SELECT sigla_uf, s.secao,
           (SELECT min(valor) FROM code_dictionary WHERE nome_coluna = 'sexo' AND chave = sexo)
               AS sexo_label,
           (SELECT min(valor) FROM code_dictionary
            WHERE nome_coluna = 'raca_cor' AND chave = raca_cor) AS raca_label,
           (SELECT min(valor) FROM code_dictionary
            WHERE nome_coluna = 'grau_instrucao_apos_2005' AND chave = grau_instrucao_apos_2005)
               AS grau_label,
           (SELECT first(description ORDER BY mentions DESC, description)
            FROM descriptions d WHERE d.secao = s.secao) AS descricao_secao
    FROM census_links LEFT JOIN subclass_sections s USING (cnae_2_subclasse)
    WHERE ano = 2021 AND vinculo_ativo_3112 = '1'
)
SELECT *, count(*) AS links FROM labelled GROUP BY ALL
