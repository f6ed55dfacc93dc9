-- uses _records
SELECT lower(trim(category)) AS lookup_value,
       min(array_to_string(list_transform(string_split(lower(trim(category)), ' '),
           lambda w: upper(w[1]) || w[2:]), ' ')) AS standardized_as,
       count(*) AS record_count, count(DISTINCT source_system) AS source_count,
       count(DISTINCT category) AS spellings
FROM keyed
WHERE category IS NOT NULL AND lower(trim(category)) NOT IN (SELECT alias FROM category_aliases)
GROUP BY lower(trim(category))
