-- The one section that counts for each industry subclass.
SELECT subclasse AS cnae_2_subclasse, min(secao) AS secao FROM industry_directory GROUP BY ALL
