-- Every non-empty, non-header feed line with its reason (NULL when good) and first failing column.
WITH fam(family, target_table, delim, header) AS (
  VALUES ('journal', 'stg.JournalLine', ',', true), ('fxrate', 'stg.FxRate', ';', false),
         ('acccat', 'stg.AccountCategory', ',', true), ('costctr', 'stg.CostCentre', chr(9), true)
), cols AS (
  SELECT DISTINCT table_name, column_name, ordinal, data_type, max_length, precision, scale,
         is_nullable, default_expr FROM target_columns
), ncols AS (SELECT table_name, count(*) AS n FROM cols GROUP BY 1),
l AS (
  SELECT d.file_name, d.line_no, d.line, f.*,
         CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END AS clean
  FROM (SELECT DISTINCT file_name, line_no, line,
               CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
        FROM landing_lines) d
  JOIN fam f ON starts_with(d.file_name, '/landing/' || f.family || '/')
), data AS (
  SELECT l.*, n.n FROM l JOIN ncols n ON n.table_name = l.target_table
  WHERE clean <> '' AND NOT (header AND line_no = 1)
), split AS (
  SELECT *,
         string_split(array_to_string(list_transform(string_split(clean, '"'),
             lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, delim, chr(57344)) ELSE s END), '"'),
           chr(57344)) AS fields,
         (length(clean) - length(replace(clean, '"', ''))) % 2 = 0 AS balanced
  FROM data
), fld AS (
  SELECT s.file_name, s.line_no, s.target_table, u.pos, u.f
  FROM split s, LATERAL (SELECT unnest(s.fields) AS f, generate_subscripts(s.fields, 1) AS pos) u
  WHERE len(s.fields) = s.n AND s.balanced
), typed AS (
  SELECT fl.file_name, fl.line_no, c.column_name, c.ordinal, c.data_type, c.is_nullable,
         c.default_expr, c.max_length, c.precision, c.scale,
         nullif(CASE WHEN length(fl.f) >= 2 AND starts_with(fl.f, '"') AND ends_with(fl.f, '"')
                     THEN replace(substr(fl.f, 2, length(fl.f) - 2), '""', '"') ELSE fl.f END, '')
           AS raw
  FROM fld fl JOIN cols c ON c.table_name = fl.target_table AND c.ordinal = fl.pos
), checked AS (
  SELECT *, trim(raw) AS t,
    CASE
      WHEN raw IS NULL THEN true
      WHEN data_type IN ('int', 'bigint', 'smallint', 'tinyint') THEN
        regexp_full_match(trim(raw), '[+-]?\d+') AND CASE data_type
          WHEN 'int' THEN TRY_CAST(trim(raw) AS INTEGER) IS NOT NULL
          WHEN 'bigint' THEN TRY_CAST(trim(raw) AS BIGINT) IS NOT NULL
          WHEN 'smallint' THEN TRY_CAST(trim(raw) AS SMALLINT) IS NOT NULL
          ELSE TRY_CAST(trim(raw) AS INTEGER) BETWEEN 0 AND 255 END
      WHEN data_type = 'bit' THEN lower(trim(raw)) IN ('1', '0', 'true', 'false')
      WHEN data_type IN ('decimal', 'money') THEN
        regexp_full_match(trim(raw), '[+-]?(\d+(\.\d*)?|\.\d+)')
        AND abs(round(TRY_CAST(trim(raw) AS DOUBLE),
                      CASE WHEN data_type = 'money' THEN 4 ELSE scale END))
            < power(10, CASE WHEN data_type = 'money' THEN 15 ELSE precision - scale END)
      WHEN data_type = 'datetime' THEN
        (regexp_full_match(trim(raw), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         AND try_strptime(trim(raw), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        OR (regexp_full_match(trim(raw), '\d{4}-\d{2}-\d{2}')
            AND try_strptime(trim(raw), '%Y-%m-%d') IS NOT NULL)
      WHEN data_type = 'uniqueidentifier' THEN
        regexp_full_match(CASE WHEN starts_with(trim(raw), '{') AND ends_with(trim(raw), '}')
                               THEN substr(trim(raw), 2, length(trim(raw)) - 2) ELSE trim(raw) END,
                          '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
      ELSE true END AS converts
  FROM typed
), flags AS (
  SELECT file_name, line_no, column_name, ordinal,
         NOT converts OR (raw IS NULL AND NOT is_nullable AND default_expr IS NULL) AS conv_fail,
         converts AND raw IS NOT NULL AND data_type IN ('char', 'varchar', 'nchar', 'nvarchar')
           AND max_length > 0
           AND length(raw) > CASE WHEN data_type IN ('nchar', 'nvarchar') THEN max_length // 2
                                  ELSE max_length END AS trunc_fail
  FROM checked
), per_line AS (
  SELECT file_name, line_no,
         arg_min(column_name, ordinal) FILTER (WHERE conv_fail) AS conv_col,
         arg_min(column_name, ordinal) FILTER (WHERE trunc_fail) AS trunc_col
  FROM flags GROUP BY 1, 2
)
SELECT s.file_name, s.line_no, s.target_table, s.line AS raw_line,
       CASE WHEN len(s.fields) <> s.n OR NOT s.balanced THEN 'malformed'
            WHEN p.conv_col IS NOT NULL THEN 'conversion'
            WHEN p.trunc_col IS NOT NULL THEN 'truncation' END AS reason,
       CASE WHEN len(s.fields) <> s.n OR NOT s.balanced THEN NULL
            ELSE coalesce(p.conv_col, p.trunc_col) END AS column_name
FROM split s LEFT JOIN per_line p ON p.file_name = s.file_name AND p.line_no = s.line_no
