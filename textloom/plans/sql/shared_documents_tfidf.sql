WITH docs AS (SELECT doc_id, text, 'x' AS file_name, 0 AS line_no FROM documents),
tok AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t\n\f\r*$&#/"''\\,.:;?!\[\](){}<>~_-]+') AS arr FROM docs WHERE doc_id IS NOT NULL
), raw_terms AS (
    SELECT doc_id, unnest(arr) AS raw, generate_subscripts(arr, 1) - 1 AS pos FROM tok
), terms AS (
    SELECT doc_id, CAST(pos AS INTEGER) AS pos, lower(regexp_replace(replace(raw, 'İ', 'i̇'), '(\p{L}\p{M}*)Σ$', '\1ς')) AS term FROM raw_terms
),
tf AS (
    SELECT term, doc_id, count(*) AS tf FROM terms GROUP BY term, doc_id
), df AS (
    SELECT term, count(*) AS df FROM tf GROUP BY term
), n AS (
    SELECT count(*) AS n_docs FROM docs
), tfidf AS (
    SELECT tf.term, tf.doc_id, tf.tf, df.df, log10(CAST(n.n_docs AS DOUBLE) / df.df) AS idf,
           tf.tf * log10(CAST(n.n_docs AS DOUBLE) / df.df) AS weight
    FROM tf JOIN df USING (term) CROSS JOIN n
)
SELECT term, doc_id, tf, df, idf, weight FROM tfidf
