-- The gazetteer entries with a whole position.
SELECT *
FROM gazetteer
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
