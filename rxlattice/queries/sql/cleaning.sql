-- Cleans every row of the relation called raw, which the enclosing query defines.
WITH texts AS (
    SELECT * EXCLUDE (title, journal, date), date AS raw_date,
           list_transform([title, journal], lambda text: regexp_replace(
               regexp_replace(
                   CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN text ELSE '' END,
                   '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
               '\\\\?x[[:xdigit:]]{2} ?', '', 'g')) AS cleaned,
           '(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?'
               || '|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)' AS month_name,
           lower(regexp_extract(
               raw.date,
               '(?i)(?:^|[^a-z0-9])(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d? ' || month_name
                   || ' \d{4}|' || month_name || ' \d\d?, \d{4}|\d{8})(?:\D|$)',
               1)) AS stretch
    FROM raw
),
numbers AS (
    SELECT *, regexp_extract_all(stretch, '\d+')::INT[] AS n,
           instr('   jan feb mar apr may jun jul aug sep oct nov dec',
                 regexp_extract(stretch, '[a-z]{3}')) // 4 AS month
    FROM texts
),
dated AS (
    SELECT * EXCLUDE (cleaned, month_name, stretch, n, month),
           cleaned[1] AS title, cleaned[2] AS journal,
           try(CASE WHEN regexp_matches(stretch, '(^|\D)0000') THEN NULL
                    WHEN stretch LIKE '%-%' THEN make_date(n[1], n[2], n[3])
                    WHEN stretch LIKE '%/%' AND n[1] > 12 THEN make_date(n[3], n[2], n[1])
                    WHEN stretch LIKE '%/%' THEN make_date(n[3], n[1], n[2])
                    WHEN stretch LIKE '% %' THEN make_date(n[2], month, n[1])
                    ELSE make_date(n[1] // 10000, n[1] // 100 % 100, n[1] % 100) END) AS date,
           coalesce(id, '') IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') AS generated
    FROM numbers
),
hashed AS (
    SELECT *, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8')
        || encode(md5(coalesce(date::VARCHAR, 'nan') || ',' || journal || ',' || title))) AS hex
    FROM dated
)
SELECT * EXCLUDE (id, hex), title <> '' AND journal <> '' AS complete,
       CASE WHEN generated THEN concat_ws(
           '-', hex[1:8], hex[9:12], '5' || hex[14:16],
           '89ab'[('0x' || hex[17])::INT % 4 + 1] || hex[18:20], hex[21:32]
       ) ELSE id END AS id
FROM hashed
