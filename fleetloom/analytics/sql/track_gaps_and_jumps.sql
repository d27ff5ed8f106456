SELECT id, trip_id, tstamp, gap_s, distance_m, distance_m / gap_s * 2.236936 AS implied_mph,
       gap_s > 30 AS is_gap, implied_mph >= 80 AS is_jump
FROM track_legs
WHERE is_gap OR is_jump
