"""DuckDB queries for the job results that are fully expressible in SQL, over views named after the input tables."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

DUPLICATE_EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda entry: coalesce(isfinite(entry), false)))
        AND list_bool_or(list_transform(embedding, lambda entry: entry != 0))
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
), counts AS (
    SELECT vec_id, count(other) AS n_links FROM embeddings LEFT JOIN links USING (vec_id) GROUP BY vec_id
)
SELECT vec_id, n_links, min(other) AS component_id, vec_id = min(other) AS kept
FROM counts JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE runs AS (
    SELECT translate(
        unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS word
    FROM documents
), words AS (
    SELECT word, count(*) AS n FROM runs WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, n, place, word[:place - 1] || word[place + 1:] AS rest
    FROM words, generate_series(1, length(word)) AS places(place)
), near AS (
    SELECT a.word, b.word AS other, b.n FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word != b.word
    UNION SELECT a.word, b.word, b.n FROM gaps a JOIN words b ON a.rest = b.word
    UNION SELECT a.word, b.word, b.n FROM words a JOIN gaps b ON a.word = b.rest
), forms AS (
    SELECT word, words.n, count(other) AS n_near,
        if(max(near.n) >= 2 * words.n, max(near.n), NULL) AS form_n,
        if(form_n IS NULL, NULL, first(other ORDER BY near.n DESC, other)) AS form
    FROM words LEFT JOIN near USING (word)
    GROUP BY word, words.n
), rooted AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, rooted.root FROM rooted JOIN forms ON forms.form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN rooted USING (word)
"""
