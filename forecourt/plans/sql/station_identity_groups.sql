-- Addresses chained by equal lower-case text or a shared name and postcode.
-- uses: clean_price_reports
WITH RECURSIVE sightings AS (
    SELECT DISTINCT address, nullif(lower(servicestationname), '') AS name, postcode
    FROM clean_price_reports
    WHERE address <> ''
), links(address, other) AS (
    SELECT a.address, b.address
    FROM sightings AS a JOIN sightings AS b ON lower(a.address) = lower(b.address)
    UNION
    SELECT a.address, b.address FROM sightings AS a JOIN sightings AS b USING (name, postcode)
), reach(address, other) AS (
    SELECT * FROM links
    UNION
    SELECT reach.address, links.other FROM reach JOIN links ON links.address = reach.other
)
SELECT address, min(other) AS station_key, count(*) AS group_size FROM reach GROUP BY address
