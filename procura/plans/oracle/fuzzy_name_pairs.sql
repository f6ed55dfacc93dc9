-- uses _records
SELECT city_clean, state_clean, left_name, right_name, score FROM (
    SELECT *, greatest(
        CASE WHEN length(i) = 0 OR length(x) = 0 THEN 0.0 ELSE
            floor((20000 * (greatest(length(i), length(x)) - levenshtein(i, x)) + greatest(length(i), length(x)))
                  / (2 * greatest(length(i), length(x)))) / 100.0 END,
        CASE WHEN length(i) = 0 OR length(y) = 0 THEN 0.0 ELSE
            floor((20000 * (greatest(length(i), length(y)) - levenshtein(i, y)) + greatest(length(i), length(y)))
                  / (2 * greatest(length(i), length(y)))) / 100.0 END,
        CASE WHEN length(x) = 0 OR length(y) = 0 THEN 0.0 ELSE
            floor((20000 * (greatest(length(x), length(y)) - levenshtein(x, y)) + greatest(length(x), length(y)))
                  / (2 * greatest(length(x), length(y)))) / 100.0 END) AS score
    FROM (
        SELECT *, trim(i || ' ' || ra) AS x, trim(i || ' ' || rb) AS y FROM (
            SELECT a.city_clean, a.state_clean, a.name AS left_name, b.name AS right_name,
                   array_to_string(list_sort(list_intersect(a.words, b.words)), ' ') AS i,
                   array_to_string(list_sort(list_filter(a.words, lambda w: NOT list_contains(b.words, w))), ' ') AS ra,
                   array_to_string(list_sort(list_filter(b.words, lambda w: NOT list_contains(a.words, w))), ' ') AS rb
            FROM (
                SELECT DISTINCT city_clean, state_clean, supplier_name_normalized AS name,
                       list_sort(list_distinct(string_split(supplier_name_normalized, ' '))) AS words
                FROM keyed WHERE city_clean IS NOT NULL AND state_clean IS NOT NULL
                             AND supplier_name_normalized IS NOT NULL
            ) a JOIN (
                SELECT DISTINCT city_clean, state_clean, supplier_name_normalized AS name,
                       list_sort(list_distinct(string_split(supplier_name_normalized, ' '))) AS words
                FROM keyed WHERE city_clean IS NOT NULL AND state_clean IS NOT NULL
                             AND supplier_name_normalized IS NOT NULL
            ) b ON a.city_clean = b.city_clean AND a.state_clean = b.state_clean AND a.name < b.name
        )
    )
) WHERE score >= 90
