-- layered
SELECT batch_id, source_offset, source_row_number, enterprise_name,
       CASE WHEN enterprise_name IS NULL THEN 'NULL_NAME'
            WHEN enterprise_name = '' THEN 'BLANK_NAME'
            WHEN strpos(enterprise_name, chr(10)) > 0 THEN 'MULTILINE_NAME'
            ELSE 'NO_LATIN_LETTER' END AS reason
FROM bronze
WHERE NOT (enterprise_name IS NOT NULL AND enterprise_name <> '' AND strpos(enterprise_name, chr(10)) = 0
           AND regexp_matches(enterprise_name, '[A-Za-z]'))
   OR enterprise_name IS NULL
