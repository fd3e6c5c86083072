SELECT sent.source_id, sent.period AS ano, estado, sent.amount AS sent_value, kept.amount AS stored_value,
       if(kept.source_id IS NULL, 'not_stored', 'differs') AS problem
FROM newest_sent sent
LEFT JOIN stored_cells kept ON kept.source_id = sent.source_id AND kept.period = sent.period AND measure = estado
WHERE kept.source_id IS NULL OR sent.amount IS DISTINCT FROM kept.amount
