-- Square kilometres of each species' dissolved range in each protected site, in Spark SQL with the spatial names.
-- Ranges are cut before they are united, so no row or group is larger than one species in one cell. Costly values
-- come out of generators, because Spark would compute a plain column again in every filter that uses it.
WITH range_cells AS (
  SELECT id_no, cell, bool_or(fully_covered) AS filled_by_one, ST_Aggr_Union(piece) AS piece
  FROM species_ranges
  LATERAL VIEW ST_CellPieces(1.0, ST_Ground(shape)) cut
  WHERE presence IN (1, 2) AND origin IN (1, 2) AND seasonal IN (1, 2, 3)
  GROUP BY id_no, cell
),

pieces AS (
  SELECT 'range' AS layer, id_no AS owner, cell, IF(filled_by_one, ST_BinEnvelope(1.0, cell), piece) AS piece
  FROM range_cells
  UNION ALL
  SELECT 'parcel', wdpa_id, cell, coalesce(piece, ST_BinEnvelope(1.0, cell))
  FROM protected_areas
  LATERAL VIEW ST_CellPieces(1.0, ST_Ground(geom)) cut
),

-- Pieces meet in quarter-degree tiles, which spreads a crowded cell over sixteen join keys.
tiled AS (
  SELECT layer, owner, cell, tile_x, tile_y, box, filled, area, IF(filled, NULL, piece) AS piece
  FROM pieces
  LATERAL VIEW inline(array(struct(ST_Box(piece), ST_FillsCell(piece, 1.0), ST_ProjectedArea(piece))))
    measured AS box, filled, area
  LATERAL VIEW explode(sequence(floor(box.xmin * 4), least(floor(box.xmax * 4), floor(box.xmin) * 4 + 3))) x AS tile_x
  LATERAL VIEW explode(sequence(floor(box.ymin * 4), least(floor(box.ymax * 4), floor(box.ymin) * 4 + 3))) y AS tile_y
),

contributions AS (
  SELECT
    r.owner AS id_no,
    p.owner AS wdpa_id,
    explode(array(CASE
      WHEN p.filled THEN r.area
      WHEN r.filled THEN p.area
      WHEN ST_Intersects(r.piece, p.piece) THEN ST_ProjectedOverlap(r.piece, p.piece)
    END)) AS square_metres
  FROM tiled r
  JOIN tiled p USING (cell, tile_x, tile_y)
  WHERE r.layer = 'range' AND p.layer = 'parcel'
    AND r.box.xmin <= p.box.xmax AND p.box.xmin <= r.box.xmax
    AND r.box.ymin <= p.box.ymax AND p.box.ymin <= r.box.ymax
    AND tile_x = floor(greatest(r.box.xmin, p.box.xmin) * 4)
    AND tile_y = floor(greatest(r.box.ymin, p.box.ymin) * 4)
)

SELECT id_no, wdpa_id, IF(sum(square_metres) < 1, 0, sum(square_metres) / 1e6) AS total_area
FROM contributions
WHERE square_metres IS NOT NULL
GROUP BY id_no, wdpa_id
