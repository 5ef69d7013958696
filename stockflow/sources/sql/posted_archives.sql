-- The files of the mirror that are release archives.
WITH named AS (
    SELECT *, regexp_extract(path, '^(\d{4})/(\d{6})/(MOV|FOR|EXC)(\d{6})(?:_\d+)?\.7z$',
                             ['year', 'folder', 'tag', 'month']) AS part
    FROM release_archives
)
SELECT path, content, try_cast(part.month AS INT) AS release_month,
       CASE part.tag WHEN 'MOV' THEN 'mov' WHEN 'FOR' THEN 'fora' ELSE 'exc' END AS feed
FROM named
WHERE part.folder = part.month AND left(part.month, 4) = part.year
  AND release_month >= 100001 AND release_month % 100 BETWEEN 1 AND 12
