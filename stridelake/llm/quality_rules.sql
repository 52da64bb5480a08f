WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS stutters,
        list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
),
stuttered AS (SELECT doc_id, count(*) AS n FROM windows WHERE stutters GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(text, '[0-9]')) AS n_digits,
        string_split(text, chr(10)) AS lines,
        list_filter(lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded,
        len(worded) - len(list_distinct(worded)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words, coalesce(stuttered.n, 0) AS n_stutters
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN stuttered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_capitals > 50 * word_chars
        OR 100 * n_stutters > 30 * n_words OR 100 * n_dup_lines > 50 * len(lines)
        OR 100 * n_digits > 50 * word_chars
    ) AS kept
FROM measured
