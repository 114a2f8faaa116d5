-- First card row of each listing id text.
SELECT nmID, row_id, createdAt, updatedAt, description, photos, n_rows
FROM (
  SELECT coalesce(nmID, '') AS nmID, row_id,
    coalesce(createdAt, '') AS createdAt, coalesce(updatedAt, '') AS updatedAt,
    coalesce(description, '') AS description, coalesce(photos, '') AS photos,
    count(*) OVER (PARTITION BY coalesce(nmID, '')) AS n_rows,
    row_number() OVER (PARTITION BY coalesce(nmID, '') ORDER BY row_id) AS rn
  FROM cards
) WHERE rn = 1
