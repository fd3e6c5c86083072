SELECT msg_offset, source_id, sent_at, ano, estado, valor_estado, area_total, is_corrupt
FROM decoded_log LEFT JOIN plain USING (msg_offset, source_id, sent_at) WHERE topic = 'dados'
