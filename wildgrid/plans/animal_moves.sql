-- The straight lines between each tag's consecutive fixes that are at most :max_gap_s seconds apart.
-- Fixes are ordered within periods of 64 such gaps, so no tag is sorted as a whole. Those at the very start of a period
-- are also guests in the one before it, where they can end its last move but start none.
WITH placed AS (
  SELECT tag_id, fix_id, fixed_at, lon, lat, shiftright(slot, 6) - guest AS period, guest
  FROM fixes
  LATERAL VIEW explode(IF(slot & 63 = 0, array(0, 1), array(0))) copies AS guest
),

steps AS (
  SELECT tag_id, fixed_at, lon, lat, guest,
         lead(struct(fixed_at, lon, lat)) OVER (PARTITION BY tag_id, period ORDER BY fixed_at, fix_id) AS next
  FROM placed
)

SELECT tag_id, fixed_at, ST_LineString(lon, lat, next.lon, next.lat) AS geom
FROM steps
WHERE guest = 0
  AND (lon != next.lon OR lat != next.lat)
  AND unix_micros(next.fixed_at) - unix_micros(fixed_at) <= :max_gap_s * 1000000L
