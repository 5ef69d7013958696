SELECT secao, replace(descricao_secao, repeat(chr(65533), 2) || 'gua', 'Água') AS descricao_secao
FROM (SELECT DISTINCT secao, descricao_secao FROM industry_directory)
