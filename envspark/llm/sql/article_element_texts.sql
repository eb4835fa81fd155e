-- The text of each page's article element, for pages that keep nothing but their article in one.
WITH blocks AS (
    SELECT page_id, url,
           regexp_split_to_array(
               regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1), '</?(p|h1)>'
           ) AS blocks
    FROM pages
),
texts AS (
    SELECT page_id, url, coalesce(array_to_string(list_filter(list_transform(
        blocks,
        lambda block: trim(regexp_replace(
            regexp_replace(replace(block, '<br>', ' '), '<[^>]*>', '', 'g'), '[\s\p{Z}]+', ' ', 'g'
        ))
    ), lambda block: block <> ''), chr(10) || chr(10)), '')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#x27;', '''')
        .replace('&amp;', '&') AS text
    FROM blocks
)
SELECT *, length(text) AS n_chars FROM texts
