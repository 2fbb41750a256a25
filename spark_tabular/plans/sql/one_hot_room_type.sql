SELECT l.id, 'room_type_' || c.v AS feature, CASE WHEN l.room_type = c.v THEN 1 ELSE 0 END AS value
FROM listings l CROSS JOIN (SELECT DISTINCT room_type AS v FROM listings WHERE room_type IS NOT NULL) c
