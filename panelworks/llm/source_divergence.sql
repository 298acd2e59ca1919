-- What jobs.source_audit computes, in plain DuckDB SQL with a row for every source and kept term.
WITH docs AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
counts AS (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT row_no) AS n_docs
    FROM (SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs)
    GROUP BY ALL
),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS lang_share
    FROM counts GROUP BY lang, term HAVING sum(n_docs) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, n, lang_share,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER (PARTITION BY lang, source) AS share
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)
),
distances AS (
    SELECT lang, own.source, peer.source AS item, sum(abs(own.share - peer.share)) AS value
    FROM shares own JOIN shares peer USING (lang, term) GROUP BY ALL
),
pairs AS (
    SELECT lang, own.source, peer.source AS item
    FROM sources own JOIN sources peer USING (lang) WHERE own.source <> peer.source
),
findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, share - lang_share FROM shares WHERE n > 0 AND share > lang_share
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 50
