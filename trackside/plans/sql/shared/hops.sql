-- uses: ordered_events
SELECT d.vehicle, d.id AS from_id, a.id AS to_id, d.listed_at AS departure_listed_at,
       d.actual_at AS left_at, a.actual_at AS reached_at,
       date_diff('second', d.listed_at, a.listed_at) AS planned_s,
       a.delay_s::BIGINT - d.delay_s AS gain_s
FROM ordered_events d JOIN ordered_events a ON a.vehicle = d.vehicle AND a.place = d.place + 1
WHERE d.direction = 'departure' AND a.direction = 'arrival' AND a.id <> d.id AND planned_s <= 7200
