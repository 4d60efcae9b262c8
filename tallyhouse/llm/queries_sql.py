"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.steps, candidate.steps)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON candidate.vec_id != query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
counts AS MATERIALIZED (
    SELECT lang, words[first : first + size - 1] AS phrase, count(*)::HUGEINT AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM pieces), range(1, 4) sizes(size)
    WHERE first + size - 1 <= len(words)
    GROUP BY ALL
    HAVING f >= 10
),
nested AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, f FROM counts WHERE len(phrase) = 3
),
scored AS (
    SELECT DISTINCT ON (own.lang, own.phrase) own.lang, array_to_string(own.phrase, ' ') AS phrase,
           own.f::BIGINT AS a, head.f::BIGINT AS l, tail.f::BIGINT AS r,
           (1000000 * own.f * own.f // (head.f * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM counts) own
    JOIN counts head ON head.lang = own.lang AND head.phrase = own.phrase[:cut]
    JOIN counts tail ON tail.lang = own.lang AND tail.phrase = own.phrase[cut + 1:]
    ANTI JOIN nested
        ON nested.lang = own.lang AND nested.phrase = own.phrase AND 100 * nested.f >= 50 * own.f
    ORDER BY score, cut
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
