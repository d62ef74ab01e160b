WITH cells AS (
    SELECT 'episode_rows' AS source_table, *
    FROM episode_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'character_rows', *
    FROM character_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'topic_rows', *
    FROM topic_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'reference_rows', *
    FROM reference_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'user_rows', *
    FROM user_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL SELECT 'friendship_rows', *
    FROM friendship_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT source_table, column_name, count(row_no) AS row_count, count(row_no) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, count(FLOAT(cell)) AS numeric_count,
       max(length(cell))::INT AS max_length, arg_min_null(cell, row_no) AS first_text
FROM (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE ends_with(table_name, '_rows') AND column_name <> 'row_no'
)
LEFT JOIN cells USING (source_table, column_name)
GROUP BY ALL
