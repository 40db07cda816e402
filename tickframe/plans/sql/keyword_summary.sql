WITH hits AS (
    SELECT doc_id, list_filter(string_split(text, chr(10)),
               lambda s: s LIKE '%建议%' OR s LIKE '%评级%' OR s LIKE '%目标价%' OR s LIKE '%仓位%' OR s LIKE '%风险%')[1:8] AS taken
    FROM commentary_docs WHERE text IS NOT NULL
)
SELECT doc_id,
       array_to_string(list_transform(taken, lambda s: regexp_replace(s, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), chr(10)) AS summary,
       CAST(len(taken) AS INTEGER) AS n_lines
FROM hits WHERE len(taken) > 0
