SELECT pattern, record_id, name, city
FROM station_records
JOIN (VALUES ('köln'), ('^harnsel[ -]'), ('(feld|mühle)$'), ('p&r'), ('abzw .*au[)]')) patterns(pattern)
    ON regexp_matches(name, pattern, 'i')
