SELECT * FROM code_dictionary
WHERE nome_coluna IN ('sexo', 'raca_cor', 'grau_instrucao_apos_2005')
