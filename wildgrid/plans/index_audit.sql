-- Index both raw layers by one-degree cell, then account for every input row; rows without ground get no cells.
SET spark.sql.parquet.compression.codec=snappy;

DROP TABLE IF EXISTS range_cell_index;
CREATE TABLE range_cell_index USING parquet AS
SELECT objectid AS feature_id, cell, fully_covered, piece,
       ST_ProjectedArea(coalesce(piece, ST_BinEnvelope(1.0, cell))) AS square_metres
FROM species_ranges
LATERAL VIEW ST_CellPieces(1.0, shape) cut;

DROP TABLE IF EXISTS parcel_cell_index;
CREATE TABLE parcel_cell_index USING parquet AS
SELECT parcel_id AS feature_id, cell, fully_covered, piece,
       ST_ProjectedArea(coalesce(piece, ST_BinEnvelope(1.0, cell))) AS square_metres
FROM protected_areas
LATERAL VIEW ST_CellPieces(1.0, geom) cut;

-- Input rows and index rows meet in one aggregate, so no shape is shuffled and no input row can get lost in a join.
DROP TABLE IF EXISTS index_audit;
CREATE TABLE index_audit USING parquet AS
WITH entries (layer, feature_id, fully_covered, piece_m2, whole_m2) AS (
  SELECT 'species_ranges', objectid, NULL, NULL, ST_ProjectedArea(ST_Ground(shape)) FROM species_ranges
  UNION ALL
  SELECT 'protected_areas', parcel_id, NULL, NULL, ST_ProjectedArea(ST_Ground(geom)) FROM protected_areas
  UNION ALL
  SELECT 'species_ranges', feature_id, fully_covered, square_metres, NULL FROM range_cell_index
  UNION ALL
  SELECT 'protected_areas', feature_id, fully_covered, square_metres, NULL FROM parcel_cell_index
)
SELECT layer, feature_id, count(fully_covered) AS cells, count_if(fully_covered) AS full_cells,
       CASE WHEN sum(piece_m2) >= 1 THEN sum(piece_m2) / 1e6 WHEN count(whole_m2) > 0 THEN 0 END AS pieces_km2,
       IF(sum(whole_m2) < 1, 0, sum(whole_m2) / 1e6) AS whole_km2
FROM entries
GROUP BY layer, feature_id;

SELECT * FROM index_audit;
