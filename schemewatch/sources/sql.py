"""DuckDB SQL for the drop folder listing."""

WORKBOOK_LISTING = """
SELECT file_path, folder, file_name, octet_length(file_bytes) AS size_bytes, received_at,
       row_number() OVER (PARTITION BY folder ORDER BY received_at DESC, file_path DESC) = 1 AS newest_in_folder
FROM (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           left(file_path, greatest(length(file_path) - length(file_name) - 1, 0)) AS folder
    FROM inbox_files
)
WHERE ends_with(file_path, '.xlsx') OR ends_with(file_path, '.xls') OR ends_with(file_path, '.XLS')
"""
