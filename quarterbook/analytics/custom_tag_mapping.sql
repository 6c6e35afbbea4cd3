-- The most similar standard label for each custom one, by comparing all pairs.
WITH entries AS (
    SELECT custom, tag, tlabel, list_distinct([lower(w) FOR w IN regexp_extract_all(tlabel, '[A-Za-z0-9]+')]) AS words
    FROM (SELECT DISTINCT custom, tag, tlabel FROM raw_tag WHERE tag IS NOT NULL AND tlabel IS NOT NULL)
),
scores AS (
    SELECT c.tag, c.tlabel, s.tag AS standard_tag,
           len(list_intersect(c.words, s.words)) / greatest(len(list_distinct(c.words || s.words)), 1) AS similarity
    FROM entries c, entries s
    WHERE c.custom = 1 AND s.custom = 0
),
best AS (
    SELECT * FROM scores WHERE similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY tag, tlabel ORDER BY similarity DESC, standard_tag) = 1
)
SELECT tag, tlabel, standard_tag, similarity FROM entries LEFT JOIN best USING (tag, tlabel) WHERE custom = 1
