WITH parts AS (SELECT string_split(coalesce(ingredients, ''), ',') AS parts FROM products),
x AS (SELECT regexp_replace(lower(unnest(parts)), '^[\s\x{00a0}\x{2000}-\x{200a}\x{3000}\x{202f}\x{205f}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00a0}\x{2000}-\x{200a}\x{3000}\x{202f}\x{205f}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g') AS p FROM parts)
SELECT (SELECT avg(len(parts)) FROM parts) AS mean_ingredients,
       (SELECT count(DISTINCT p) FROM x WHERE p <> '') AS n_distinct
