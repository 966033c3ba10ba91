-- uses: sessions_built
WITH RECURSIVE links AS (
    SELECT DISTINCT agent_id, station_id
    FROM sessions_built
    WHERE agent_id IS NOT NULL AND station_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.station_id, b.station_id AS other
    FROM links a JOIN links b USING (agent_id)
),
reachable AS (
    SELECT * FROM neighbours
    UNION
    SELECT r.station_id, n.other FROM reachable r JOIN neighbours n ON n.station_id = r.other
),
pools AS (SELECT station_id, min(other) AS pool_id FROM reachable GROUP BY ALL),
members AS (
    SELECT 'station' AS member_kind, station_id AS member_id, pool_id FROM pools
    UNION SELECT 'agent', agent_id, pool_id FROM links JOIN pools USING (station_id)
)
SELECT *, count(*) FILTER (member_kind = 'agent') OVER pool AS pool_agents,
    count(*) FILTER (member_kind = 'station') OVER pool AS pool_stations
FROM members
WINDOW pool AS (PARTITION BY pool_id)
