-- Every census link with its cell in the feeds' codes, beside the raw codes.
SELECT * RENAME (id_municipio AS raw_municipio, sexo AS raw_sexo),
       CASE WHEN regexp_full_match(left(c.id_municipio, 6), ' *[+-]?[0-9]+ *')
            THEN left(c.id_municipio, 6)::BIGINT END AS id_municipio,
       CASE WHEN regexp_full_match(grau_instrucao_apos_2005, ' *[+-]?[0-9]{1,9} *')
            THEN coalesce(nullif(grau_instrucao_apos_2005::INT, -1), 99) END AS grau_instrucao,
       CASE raca_cor WHEN '1' THEN 5 WHEN '2' THEN 1 WHEN '4' THEN 2 WHEN '6' THEN 4
                     WHEN '8' THEN 3 WHEN '9' THEN 9 WHEN '-1' THEN 6 END AS raca,
       CASE c.sexo WHEN '1' THEN 1 WHEN '2' THEN 3 WHEN '-1' THEN 9 END AS sexo
FROM census_links c
