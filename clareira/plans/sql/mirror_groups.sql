SELECT source_id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.source_id = reach.source_id) AS links
FROM reach GROUP BY source_id
