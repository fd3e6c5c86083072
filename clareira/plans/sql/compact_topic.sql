SELECT source_id, ano, estado, msg_offset, valor_estado, area_total, sent_at, count(*) OVER cell - 1 AS superseded
FROM plain WINDOW cell AS (PARTITION BY source_id, ano, estado) QUALIFY msg_offset = max(msg_offset) OVER cell
