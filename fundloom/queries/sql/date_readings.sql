WITH folded AS (
    SELECT DISTINCT raw_text, translate(raw_text, '０１２３４５６７８９', '0123456789') AS text FROM feed_cells
), rules AS (
    SELECT raw_text, 'price' AS rule,
           regexp_replace(regexp_replace(text, '[／－-]', '/', 'g'), '[^0-9/]', '', 'g') AS text
    FROM folded
    UNION ALL
    SELECT raw_text, 'dividend', regexp_replace(regexp_replace(text, '[年月／－-]', '/', 'g'), '[^0-9/]', '', 'g')
    FROM folded
    UNION ALL
    SELECT raw_text, 'quote',
           CASE WHEN contains(text, '年') THEN replace(regexp_replace(text, '[年月]', '/', 'g'), '日', '') ELSE text END
    FROM folded
), parts AS (
    SELECT raw_text, rule, TRY_CAST(regexp_extract_all(text, '[0-9]+') AS BIGINT[]) AS part,
           part[1] + CASE WHEN part[1] <= 300 OR (rule = 'dividend' AND part[1] < 1911) THEN 1911 ELSE 0 END AS year
    FROM rules
    WHERE regexp_full_match(text, '[\s\pZ]*[0-9]+[\s\pZ]*(/[\s\pZ]*[0-9]+[\s\pZ]*){2}')
), readings AS (
    SELECT raw_text, rule, TRY(make_date(year, part[2], part[3])) AS day
    FROM parts
    WHERE year <= 9999 AND (rule <> 'dividend' OR year BETWEEN 1990 AND 2100)
)
SELECT raw_text, max(day) FILTER (rule = 'price') AS price_date,
       max(day) FILTER (rule = 'dividend') AS dividend_date, max(day) FILTER (rule = 'quote') AS quote_date
FROM readings
GROUP BY raw_text
