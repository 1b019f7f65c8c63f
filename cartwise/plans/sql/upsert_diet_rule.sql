SELECT profile, keyword FROM diet_rules WHERE profile <> 'Low sodium diet'
UNION
SELECT 'Low sodium diet', coalesce(s.canonical, k.kw)
FROM (SELECT lower(unnest(['sel', 'sodium', 'salt', 'sels'])) AS kw) k
LEFT JOIN term_synonyms s ON s.token = k.kw
