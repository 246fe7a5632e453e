-- The days of the date dimension.
SELECT DATE '2015-01-01' + range::INT AS date_id FROM range(3650)
