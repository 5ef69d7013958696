SELECT *, filed - cancelled AS copies
FROM (
    SELECT * EXCLUDE (feed, release_month),
           count(*) FILTER (feed <> 'exc') AS filed, count(*) FILTER (feed = 'exc') AS cancelled
    FROM movements
    GROUP BY ALL
)
WHERE filed > cancelled
