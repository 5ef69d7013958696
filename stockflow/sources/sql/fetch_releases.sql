-- uses: expected_releases, posted_archives
SELECT coalesce(posted_archives.path, expected_releases.path) AS path, feed, release_month,
       if(content IS NULL, 'missing', 'fetched') AS status,
       octet_length(content) AS bytes, sha256(content) AS sha256
FROM expected_releases LEFT JOIN posted_archives USING (feed, release_month)
