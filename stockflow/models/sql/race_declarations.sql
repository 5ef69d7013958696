-- The groups that get race probabilities, and how many of their filings declare a race.
SELECT id_municipio, grau_instrucao, sexo, count(*) FILTER (raca BETWEEN 1 AND 5) AS declared,
       count(*) - declared AS undeclared
FROM movements WHERE feed = 'mov' AND release_month > 202312
GROUP BY id_municipio, grau_instrucao, sexo
