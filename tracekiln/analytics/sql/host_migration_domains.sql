-- Uses: instance_migrations
WITH RECURSIVE links AS (
    SELECT from_host AS host, to_host AS neighbour FROM instance_migrations
    UNION
    SELECT to_host, from_host FROM instance_migrations
), reach (host, reached) AS (
    SELECT host, host FROM links
    UNION
    SELECT r.host, l.neighbour FROM reach r JOIN links l ON l.host = r.reached
)
SELECT host, min(reached) AS domain_name, count(*) AS domain_hosts, neighbours
FROM reach
JOIN (SELECT host, count(DISTINCT neighbour) AS neighbours FROM links GROUP BY host) USING (host)
GROUP BY host, neighbours
