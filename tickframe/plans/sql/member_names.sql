SELECT symbol, name FROM (
    SELECT symbol, name,
           ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY in_date DESC, name) AS rn
    FROM (
        SELECT regexp_replace(symbol, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS symbol, in_date,
               NULLIF(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS name
        FROM index_members
    ) WHERE name IS NOT NULL
) WHERE rn = 1
