-- Cards per form of their photos text.
WITH f AS (
  SELECT CASE
    WHEN photos IS NULL OR photos = '' THEN 'missing'
    WHEN NOT json_valid(photos) OR json_type(photos) <> 'ARRAY' THEN 'invalid'
    WHEN coalesce(json_type(photos, '$[0]'), '') <> 'OBJECT' THEN 'no_link'
    WHEN json_exists(photos, '$[0].big') THEN
      CASE WHEN coalesce(json_extract_string(photos, '$[0].big'), '') <> '' THEN 'big' ELSE 'blank_big' END
    WHEN json_exists(photos, '$[0].url') THEN 'url'
    ELSE 'no_link' END AS form
  FROM cards
)
SELECT form, count(*) AS n_cards FROM f GROUP BY form
