WITH pieces AS (
    SELECT doc_id, list_filter(
               list_transform(string_split(text, chr(10)), lambda s: regexp_replace(s, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
               lambda s: length(s) > 3) AS kept
    FROM commentary_docs WHERE text IS NOT NULL
), lines AS (
    SELECT doc_id, CAST(i AS INTEGER) AS line_no, kept[i] AS line
    FROM pieces, range(1, LEAST(len(kept), 30) + 1) t(i)
)
SELECT doc_id, line_no, line,
       CASE WHEN (starts_with(line, '🚀') OR starts_with(line, '📈') OR starts_with(line, '🎯')
                  OR starts_with(line, '✅') OR starts_with(line, '🏆') OR starts_with(line, '⚠️'))
            THEN CASE WHEN contains(line, '买入') THEN 'buy' ELSE 'neutral' END
            WHEN contains(line, '评分') OR contains(line, '目标价') OR contains(line, '仓位') THEN 'key'
            WHEN contains(line, '风险') OR contains(line, '注意') THEN 'risk'
            ELSE 'plain' END AS tag
FROM lines
