WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([srcip, dstip]) AS host, unnest([dstip, srcip]) AS neighbour
    FROM network_traffic
    WHERE label = 1 AND srcip IS NOT NULL AND dstip IS NOT NULL
), reach (host, seed) AS (
    -- The smallest address of a component has no smaller neighbour.
    SELECT host, host FROM links GROUP BY host HAVING host <= min(neighbour)
    UNION
    SELECT neighbour, seed FROM reach JOIN links USING (host) WHERE neighbour > seed
), members AS (
    SELECT host, min(seed) AS component FROM reach GROUP BY host
)
SELECT host, component, count(*) OVER (PARTITION BY component) AS component_size FROM members
