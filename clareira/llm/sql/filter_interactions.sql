-- DuckDB: runs every document through every order of the five filters.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
           concat(
               CASE WHEN len(words) < 200 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS in_turn
    FROM letters a, letters b, letters c, letters d, letters e WHERE len(list_distinct(in_turn)) = 5
),
fates AS (
    SELECT *, list_position([contains(failed, letter) FOR letter IN in_turn], true) AS removed_at
    FROM judged, orders
),
steps AS (
    SELECT part, array_to_string(in_turn, '') AS filter_order, CAST(turn AS INTEGER) AS step,
           in_turn[turn] AS letter,
           count(*) FILTER (coalesce(removed_at > turn, true)) AS kept,
           count(*) FILTER (removed_at = turn) AS removed,
           count(*) FILTER (removed_at < turn AND contains(failed, in_turn[turn])) AS redundant,
           count(*) FILTER (failed = in_turn[turn]) AS unique_fails,
           count(*) FILTER (removed_at = turn AND is_good) AS good_lost,
           count(*) FILTER (removed_at = turn AND is_toxic) AS toxic_lost
    FROM fates, range(1, 6) turns(turn) GROUP BY part, in_turn, turn
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM steps
