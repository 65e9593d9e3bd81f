WITH split AS (
    SELECT doc_id, lang, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM numbered
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(8) r(step)
    GROUP BY doc_id
), stop_words AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word
    FROM unnest(string_split(
        'the of and to a in is that it for on was with as be by this are at from have an '
        || 'der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als '
        || 'de la le et les des en un du une que est pour qui dans par au pas sur avec '
        || 'de la que el en y a los se del las un por con no una su para es al lo', ' ')) listed(word)
), stops AS (
    SELECT doc_id, count(*) AS n FROM numbered SEMI JOIN stop_words USING (word) GROUP BY doc_id
), counted AS (
    SELECT doc_id, lang, whole, lines, len(lines) AS n_lines, len(words) AS n_words,
           length(array_to_string(words, '')) AS word_chars, len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           n_lines - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words, coalesce(stops.n, 0) AS n_stop_words
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *, [name FOR name IN [
        IF(n_words < 20, 'too_short', NULL),
        IF(n_repeat_words > 0.3 * n_words, 'repeated_words', NULL),
        IF(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL),
        IF(n_symbols > 0.25 * n_words, 'symbols', NULL),
        IF(len(regexp_extract_all(whole, '[^\x20\x09-\x0D\pL\pM]')) > 0.5 * word_chars, 'non_letters', NULL),
        IF(len(regexp_extract_all(whole, '\p{Lu}{2,}')) > 0.5 * n_words, 'capitals', NULL),
        IF(n_words >= 80 AND n_stop_words < 0.02 * n_words AND coalesce(lang IN ('en', 'de', 'fr', 'es'), true),
           'stop_words', NULL),
        IF(n_lines >= 4 AND n_dup_lines > 0.5 * n_lines, 'duplicate_lines', NULL),
        IF(n_lines >= 10 AND n_words < 3 * n_lines, 'short_lines', NULL),
        IF(n_lines >= 4 AND len([1 FOR line IN lines IF regexp_matches(line, '^ *[•◦▪*-]')]) > 0.9 * n_lines,
           'bullet_lines', NULL),
        IF(n_lines >= 4 AND len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\r? *$')]) > 0.3 * n_lines,
           'ellipsis_lines', NULL)
    ] IF name IS NOT NULL] AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
