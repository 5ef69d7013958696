-- uses: expected_releases, posted_archives
SELECT feed, make_date(ano, mes, 1) AS data, ano, mes, printf('%02d', mes) AS mes_competencia,
       'ftp://files.example.invalid/labour%20data/' || expected_releases.path AS ftp,
       count(posted_archives.path) AS archives
FROM expected_releases LEFT JOIN posted_archives USING (feed, release_month)
GROUP BY ALL
