"""DuckDB reference queries that tests use to verify the exactly specified columns of the corpus reports."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DOCUMENT_MEASURES = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
positions AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT n, i, word AS a, lead(word, 1) OVER later AS b, lead(word, 2) OVER later AS c
    FROM positions WINDOW later AS (PARTITION BY n ORDER BY i)
),
repeated AS (SELECT n, i FROM windows WHERE c IS NOT NULL QUALIFY count(*) OVER (PARTITION BY n, a, b, c) > 1),
covered AS (SELECT n, count(DISTINCT i + step) AS n_covered FROM repeated, range(3) AS steps(step) GROUP BY n)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (n)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents
"""

BENCHMARK_OVERLAP = f"""
WITH split AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS passage
    FROM items WHERE width > 0
),
positions AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split),
ahead AS (
    SELECT n, start, list(word) OVER (PARTITION BY n ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM positions
),
windows AS (
    SELECT n, start, words[1:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
),
hit_words AS (
    SELECT n, item_id, unnest(range(start, start + width)) AS i FROM windows JOIN item_windows USING (passage)
),
hits AS (
    SELECT n, count(DISTINCT i) AS n_found, list_sort(list_distinct(list(item_id))) AS ids FROM hit_words GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_found, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (n)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_no, lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang),
positions AS (SELECT piece_no, lang, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
ahead AS (
    SELECT lang, list(word) OVER (PARTITION BY piece_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words
    FROM positions
),
frequent AS MATERIALIZED (
    SELECT lang, words[1:width] AS phrase, count(*) AS f
    FROM ahead JOIN range(1, 6) AS widths(width) ON width <= len(words) GROUP BY ALL HAVING f >= 100
),
inner_parts AS (
    SELECT lang, phrase[i:j] AS part, f
    FROM frequent, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(phrase) AND j - i + 1 < len(phrase)
),
free AS (
    SELECT own.* FROM frequent AS own
    ANTI JOIN inner_parts AS longer ON (own.lang, own.phrase) = (longer.lang, longer.part) AND longer.f >= own.f
),
cuts AS (
    SELECT lang, phrase, f AS a, k, phrase[1:k] AS head, phrase[k + 1:] AS tail
    FROM free JOIN range(1, 5) AS places(k) ON k < len(phrase)
),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.phrase, ' ') AS joined, a, heads.f AS l, tails.f AS r, n,
        ((1000::HUGEINT * a * n) // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN totals ON cuts.lang = totals.lang
    JOIN frequent AS heads ON (cuts.lang, head) = (heads.lang, heads.phrase)
    JOIN frequent AS tails ON (cuts.lang, tail) = (tails.lang, tails.phrase)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, joined) AS rank,
    joined AS phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
