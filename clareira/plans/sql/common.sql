-- Subqueries that the statements share. DuckDB only binds those that a statement uses.
WITH RECURSIVE
measure_names AS (
    SELECT unnest(names) AS measure, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS place
    FROM (SELECT string_split('$measures', ', ') AS names)
),
state_names AS (SELECT measure AS estado, place FROM measure_names WHERE measure <> 'area_total'),
staged AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY source_id, scraped_at) AS is_footer
    FROM (SELECT DISTINCT * FROM staged_rows)
),
staged_cells AS (
    SELECT *, TRY_CAST(regexp_replace(cell, '[^0-9-]', '', 'g') AS INTEGER) AS amount
    FROM staged UNPIVOT INCLUDE NULLS (cell FOR measure IN ($measures))
),
body AS (
    SELECT source_id, scraped_at, row_no, ano AS raw_ano,
           regexp_replace(ano, '[^0-9-]', '', 'g') AS ano,
           TRY_CAST(regexp_replace(COLUMNS(string_split('$measures', ', ')), '[^0-9-]', '', 'g') AS INTEGER)
    FROM staged WHERE NOT is_footer
),
last_of_period AS (
    SELECT * FROM body WHERE ano <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY source_id, scraped_at, ano)
),
snapshot_pairs AS (
    SELECT *, lag(scraped_at) OVER (PARTITION BY source_id ORDER BY scraped_at) AS previous_at
    FROM (SELECT DISTINCT source_id, scraped_at FROM staged) QUALIFY previous_at IS NOT NULL
),
period_cells AS (
    SELECT source_id, scraped_at AS seen_at, ano, measure, amount
    FROM last_of_period UNPIVOT INCLUDE NULLS (amount FOR measure IN ($measures))
),
revised_cells AS (
    SELECT source_id, scraped_at, previous_at, ano, measure,
           older.amount AS old_value, newer.amount AS new_value,
           CASE WHEN older.seen_at IS NULL THEN 'added' WHEN newer.seen_at IS NULL THEN 'removed'
                ELSE 'revised' END AS change_type
    FROM (FROM snapshot_pairs JOIN period_cells USING (source_id) WHERE seen_at = scraped_at) newer
    FULL JOIN (FROM snapshot_pairs JOIN period_cells USING (source_id) WHERE seen_at = previous_at) older
        USING (source_id, scraped_at, previous_at, ano, measure)
    WHERE change_type <> 'revised' OR older.amount IS DISTINCT FROM newer.amount
),
period_totals AS (
    SELECT source_id, scraped_at, ano, CAST(coalesce(sum(area_total), 0) AS BIGINT) AS total
    FROM body WHERE ano IS NOT NULL GROUP BY ALL
),
period_bands AS (
    SELECT *,
           CASE total WHEN min(total) OVER snapshot THEN 'min' WHEN max(total) OVER snapshot THEN 'max'
                ELSE 'within' END AS band,
           CAST(row_number() OVER (PARTITION BY source_id, scraped_at ORDER BY ano) AS INTEGER) AS sort_no
    FROM period_totals WINDOW snapshot AS (PARTITION BY source_id, scraped_at)
),
state_sums AS (
    SELECT source_id, scraped_at, measure AS estado,
           CAST(sum(amount) FILTER (NOT is_footer) AS BIGINT) AS total,
           CAST(row_number() OVER (PARTITION BY source_id, scraped_at ORDER BY measure) AS INTEGER) AS sort_no
    FROM staged_cells WHERE measure <> 'area_total' GROUP BY source_id, scraped_at, measure
),
footer_cells AS (
    SELECT source_id, scraped_at, ano, measure, place AS sort_no, cell,
           CASE WHEN regexp_full_match(cell, '%*[+-]?[0-9]+(\.[0-9]+)?%*')
                THEN CAST(trim(cell, '%') AS DOUBLE) END AS pct
    FROM staged_cells JOIN measure_names USING (measure) WHERE is_footer
),
loadable AS (
    SELECT * FROM (
        SELECT source_id, scraped_at, row_no,
               regexp_replace(nullif(COLUMNS(string_split('$columns', ', ')), ''), '[^0-9-]', '', 'g')
        FROM staged
    ) WHERE ano <> ''
),
newest_loadable AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (PARTITION BY source_id, ano ORDER BY scraped_at DESC, row_no DESC) = 1
),
stored_cells AS (
    SELECT *, TRY_CAST(regexp_replace(cell, '[^0-9-]', '', 'g') AS INTEGER) AS amount,
           coalesce(regexp_full_match(cell, 'None|[\t-\r\x85\pZ]*'), true) AS missing
    FROM (SELECT *, ano AS period FROM stored_rows) UNPIVOT INCLUDE NULLS (cell FOR measure IN ($columns))
),
invalid_keys AS (SELECT DISTINCT source_id, period AS ano FROM stored_cells WHERE missing),
year_cells AS (
    SELECT source_id, TRY_CAST(period AS INTEGER) AS year_no, measure, amount
    FROM stored_cells WHERE measure <> 'ano' AND regexp_full_match(period, '[0-9]{4}')
),
themed_cells AS (
    SELECT year_cells.*, url, coalesce(theme, 'unknown') AS theme
    FROM year_cells LEFT JOIN sites USING (source_id) WHERE amount IS NOT NULL
),
prints AS (
    SELECT source_id, year_no, list(amount ORDER BY measure) AS figures,
           count(amount) = 9 AND bool_or(amount <> 0) AS is_telling
    FROM year_cells WHERE measure <> 'area_total' GROUP BY source_id, year_no
),
linked AS (
    SELECT one.source_id, other.source_id AS partner
    FROM prints one JOIN prints other USING (year_no, figures)
    WHERE one.source_id <> other.source_id AND one.is_telling GROUP BY ALL HAVING count(*) >= 3
),
reach (source_id, member) AS (
    SELECT DISTINCT source_id, source_id FROM stored_rows
    UNION
    SELECT reach.source_id, partner FROM reach JOIN linked ON linked.source_id = member
),
decoded_log AS (
    SELECT *, payload IS NULL OR NOT regexp_full_match(payload, replace(
               '\{"ano": "[^"\\]*", "estado": "[^"\\]*", "valor_estado": "[^"\\]*", "area_total": "[^"\\]*"\}',
               '"', '''')) AS is_corrupt
    FROM (SELECT DISTINCT *, TRY(decode(msg_value)) AS payload FROM topic_messages)
),
plain AS (
    SELECT msg_offset, source_id, sent_at, parts[4] AS ano, parts[8] AS estado,
           parts[12] AS valor_estado, parts[16] AS area_total,
           regexp_replace(parts[4], '[^0-9-]', '', 'g') AS period,
           TRY_CAST(regexp_replace(parts[12], '[^0-9-]', '', 'g') AS INTEGER) AS amount
    FROM (SELECT *, string_split(payload, '''') AS parts FROM decoded_log WHERE topic = 'dados' AND NOT is_corrupt)
),
newest_sent AS (
    SELECT * FROM plain JOIN state_names USING (estado) WHERE period <> ''
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY source_id, period, estado)
)
