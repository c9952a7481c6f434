-- One edit apart: the common start and the common end cover all but one letter of the longer.
WITH words AS MATERIALIZED ${title_words},
names AS MATERIALIZED (SELECT * FROM ${dictionary} WHERE name IS NOT NULL),
near AS MATERIALIZED (
    SELECT word, name, atccode
    FROM (SELECT DISTINCT word FROM words WHERE word NOT IN (SELECT name FROM names))
    JOIN names ON abs(length(word) - length(name)) <= 1 AND levenshtein(word, name) <= 4
    WHERE regexp_full_match(name, '\pL{8,}')
),
misspellings AS (
    SELECT * FROM near
    WHERE list_bool_or(list_transform(range(length(name) + 1), lambda n:
        left(word, n) = left(name, n) AND (
            substr(word, n + 2) = substr(name, n + 2)
            OR substr(word, n + 1) = substr(name, n + 2)
            OR substr(word, n + 2) = substr(name, n + 1))))
)
SELECT atccode, source, line_no, min(word) AS word
FROM words JOIN misspellings USING (word)
WHERE NOT contains(lowered, name)
GROUP BY ALL
