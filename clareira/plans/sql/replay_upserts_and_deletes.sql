SELECT source_id, $columns, written_at
FROM (
    SELECT *, false AS is_delete FROM stored_rows
    UNION ALL BY NAME
    SELECT *, scraped_at AS written_at, false AS is_delete FROM loadable
    UNION ALL BY NAME
    SELECT source_id, ano, requested_at AS written_at, true AS is_delete
    FROM delete_requests WHERE answer IN ('s', 'S')
)
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY source_id, ano ORDER BY written_at DESC NULLS LAST, is_delete DESC, row_no DESC
) = 1
