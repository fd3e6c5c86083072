SELECT source_id, sent_day, ano, CAST(len(seen) AS INTEGER) AS states_seen,
       coalesce(array_to_string([s FOR s IN string_split('$states', ', ') IF NOT list_contains(seen, s)], ','), '')
           AS missing_states,
       distinct_totals
FROM (
    SELECT source_id, CAST(sent_at AS DATE) AS sent_day, ano, list(DISTINCT estado) AS seen,
           CAST(count(DISTINCT area_total) AS INTEGER) AS distinct_totals
    FROM plain JOIN state_names USING (estado) GROUP BY ALL
)
WHERE len(seen) < 9 OR distinct_totals > 1
