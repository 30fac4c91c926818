-- Final outcome of each pushed change: the outcome row with the highest attempt.
WITH o AS (SELECT DISTINCT change_id, attempt, lower(error_code) AS code FROM push_outcomes),
last AS (SELECT change_id, arg_max(code, attempt) AS code, count(*) AS attempts FROM o GROUP BY 1)
SELECT c.change_id, c.list_name, CAST(coalesce(l.attempts, 0) AS INTEGER) AS attempts,
       l.code AS error_code,
       CASE WHEN l.code IS NULL THEN 'NoResponse'
            WHEN l.code = '0x00000000' THEN 'Success'
            WHEN l.code = '0x00000001' THEN 'UnspecifiedError'
            WHEN l.code = '0x8107090d' THEN 'FolderAlreadyExists'
            WHEN l.code = '0x80020005' THEN 'InvalidLookup'
            WHEN l.code = '0x8102001a' THEN 'InvalidNumber'
            WHEN l.code = '0x8102001b' THEN 'InvalidCurrency'
            WHEN l.code = '0x8102001c' THEN 'InvalidDateTime'
            WHEN l.code = '0x8102001d' THEN 'InvalidFieldValue'
            WHEN l.code = '0x8102001f' THEN 'InvalidBoolean'
            WHEN l.code = '0x81020014' THEN 'InvalidValueForField'
            WHEN l.code = '0x81020015' THEN 'ChangeConflict'
            WHEN l.code = '0x81020016' THEN 'ItemDoesNotExist'
            WHEN l.code = '0x81020020' THEN 'InvalidHyperlink'
            ELSE 'Unknown' END AS outcome_name,
       l.code IS NOT NULL AND l.code = '0x00000000' AS succeeded
FROM list_changes c LEFT JOIN last l ON l.change_id = c.change_id
