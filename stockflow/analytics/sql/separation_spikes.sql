-- uses: municipal_panel
WITH centred AS (
    SELECT id_municipio, ano, mes, -demitido AS separations,
           median(-demitido) OVER (PARTITION BY id_municipio) AS typical
    FROM municipal_panel WHERE ano >= 2022
)
SELECT *, median(abs(separations - typical)) OVER (PARTITION BY id_municipio) AS spread,
       (separations - typical) / greatest(spread, 1) AS score
FROM centred
QUALIFY score >= 5
