-- Valid writes of the write log, each seq once.
  SELECT DISTINCT * FROM user_writes
  WHERE uid IS NOT NULL AND uid <> ''
    AND ((kind = 'signup' AND signup IS NOT NULL)
      OR (kind = 'booking' AND booking IS NOT NULL
          AND booking['destination'] IS NOT NULL AND booking['start_date'] IS NOT NULL
          AND booking['end_date'] IS NOT NULL AND booking['room_type'] IS NOT NULL
          AND booking['room_price'] IS NOT NULL)
      OR (kind = 'card' AND card IS NOT NULL)
      OR (kind = 'confirm' AND confirmation_number IS NOT NULL))
