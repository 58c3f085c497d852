WITH cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (CAST(dur AS DOUBLE) AS dur) FROM network_traffic))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *, column_name IN ('srcip', 'sport', 'dstip', 'dsport', 'proto', 'state', 'service', 'attack_cat') AS is_text
    FROM cells
)
SELECT column_name,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text) AS min_value,
       max(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text) AS max_value,
       CAST(max(length(value)) FILTER (is_text) AS INTEGER) AS max_length
FROM typed
GROUP BY ALL
