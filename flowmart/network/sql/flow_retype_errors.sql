WITH decoded AS (
    SELECT line_id, file_name,
           array_to_string(list_transform(regexp_extract_all(hex(raw_line), '..'),
                                          lambda pair: chr(('0x' || pair)::INT)), '') AS line
    FROM flow_lines
), split AS (
    SELECT line_id, file_name,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM decoded
), checked AS (
    SELECT line_id, file_name,
           unnest(['dur', 'sbytes', 'dbytes', 'stime', 'ltime', 'label']) AS column_name,
           unnest([fields[7], fields[8], fields[9], fields[29], fields[30], fields[49]]) AS raw_value
    FROM split
    WHERE len(fields) <= 49
)
SELECT line_id, '*' AS column_name, file_name, CAST(NULL AS VARCHAR) AS raw_value FROM split WHERE len(fields) > 49
UNION ALL
SELECT line_id, column_name, file_name, raw_value
FROM checked
WHERE raw_value NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND CASE WHEN column_name IN ('sbytes', 'dbytes', 'label')
           THEN regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') AND TRY_CAST(raw_value AS INTEGER) IS NOT NULL
           ELSE regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(if(column_name = 'dur', TRY_CAST(raw_value AS FLOAT), TRY_CAST(raw_value AS DOUBLE)))
      END IS NOT TRUE
