-- Main photo link of each card: element 0's big, else its url, else ''.
-- NULL listing ids read as '', like every blank text cell.
SELECT row_id, coalesce(nmID, '') AS nmID,
  CASE
    WHEN photos IS NULL OR photos = '' THEN ''
    WHEN NOT json_valid(photos) THEN ''
    WHEN json_type(photos) <> 'ARRAY' THEN ''
    WHEN coalesce(json_type(photos, '$[0]'), '') <> 'OBJECT' THEN ''
    WHEN json_exists(photos, '$[0].big') THEN coalesce(json_extract_string(photos, '$[0].big'), '')
    WHEN json_exists(photos, '$[0].url') THEN coalesce(json_extract_string(photos, '$[0].url'), '')
    ELSE ''
  END AS card_photo_url
FROM cards
