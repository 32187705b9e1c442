-- The lines within 50 metres of each footprint's centre.
SELECT pk, road_id FROM road_distances WHERE distance_m <= 50
