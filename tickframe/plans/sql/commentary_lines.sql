WITH pieces AS (
    SELECT doc_id, list_filter(
               list_transform(string_split(text, chr(10)), lambda s: regexp_replace(s, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
               lambda s: length(s) > 3) AS kept
    FROM commentary_docs WHERE text IS NOT NULL
)
SELECT doc_id, CAST(i AS INTEGER) AS line_no, kept[i] AS line, CAST(GREATEST(len(kept) - 30, 0) AS BIGINT) AS n_more
FROM pieces, range(1, LEAST(len(kept), 30) + 1) t(i)
