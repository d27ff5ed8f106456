-- Per delivered page: the trip id in each heading, and each table as rows of cell texts.
SELECT page_id, batch_id,
       [try_cast(regexp_extract(regexp_replace(heading, '<[^>]*>', '', 'g'), '[0-9]{9}') AS BIGINT)
        FOR heading IN regexp_extract_all(html, '(?is)<h3\b[^>]*>(.*?)</h3>', 1)] AS ids,
       [[[regexp_replace(cell, '<[^>]*>', '', 'g')
          FOR cell IN regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1)]
         FOR line IN regexp_extract_all(grid, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)]
        FOR grid IN regexp_extract_all(html, '(?is)<table\b[^>]*>(.*?)</table>', 1)] AS grids
FROM stop_pages
WHERE status = 200 AND html IS NOT NULL
