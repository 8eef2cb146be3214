-- Every destination, sailing and room combination with its booking link.
SELECT d.destination, s.sailing_id, r.room_id, d.label, d.port, s.start_date, s.end_date, r.room_type, r.room_price,
  'passenger.html?' || d.destination || '&' || s.start_date || '&' || s.end_date || '&'
    || replace(r.room_type, ' ', '%20') || '&' || r.room_price AS link
FROM destinations d CROSS JOIN sailings s CROSS JOIN rooms r
