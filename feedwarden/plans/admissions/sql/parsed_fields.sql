SELECT
    *,
    CASE WHEN raw_value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
         THEN regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') END AS bare,
    CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(bare AS DOUBLE))
         THEN try_cast(bare AS DOUBLE) END AS number,
    CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
          AND bare[:4] BETWEEN '1678' AND '2261'
         THEN try_cast(bare AS TIMESTAMP) END AS moment
FROM admissions
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    COLUMNS(* EXCLUDE (record_id, delivery_id, site_id, source_file, received_at))
))
