-- The cell texts that are numbers. The value is null if it is too large for any column.
SELECT raw_text, bare, TRY_CAST(bare AS DECIMAL(38, 12)) AS number
FROM (
    SELECT DISTINCT raw_text,
           regexp_replace(translate(raw_text, '０１２３４５６７８９,', '0123456789'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
    FROM feed_cells
)
WHERE regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
