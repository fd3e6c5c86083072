-- MurmurHash2 of each distinct key, with the multiplier 1540483477 and the seed 2538058380.
WITH key_words AS (
    SELECT msg_key, octet_length(msg_key) AS size,
           [CAST('0x0' || array_to_string([substr(hex(msg_key), 2 * (first + byte) + 1, 2)
                                           FOR byte IN [3, 2, 1, 0]], '') AS BIGINT)
            FOR first IN range(0, octet_length(msg_key), 4)] AS words
    FROM (SELECT DISTINCT msg_key FROM topic_messages WHERE msg_key IS NOT NULL)
),
key_hashes AS (
    SELECT msg_key,
           [xor(word, word >> 24) * 1540483477 % 4294967296
            FOR word IN [whole * 1540483477 % 4294967296 FOR whole IN words[:size // 4]]] AS mixed,
           list_reduce(list_prepend(xor(2538058380, size), mixed),
                       lambda state, word: xor(state * 1540483477 % 4294967296, word)) AS absorbed,
           CASE size % 4 WHEN 0 THEN absorbed ELSE xor(absorbed, words[-1]) * 1540483477 % 4294967296 END AS ended,
           xor(ended, ended >> 13) * 1540483477 % 4294967296 AS stirred
    FROM key_words
)
SELECT CAST(coalesce(xor(stirred, stirred >> 15) % 2147483648 % 6, 0) AS INTEGER) AS partition_no,
       row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) - 1 AS partition_offset,
       msg_offset, source_id, sent_at,
       coalesce(TRY(decode(msg_key)), replace(decode(msg_key, 'replace'), '?', chr(65533))) AS key_text,
       octet_length(msg_value) AS payload_bytes
FROM decoded_log LEFT JOIN key_hashes USING (msg_key) WHERE topic = 'dados'
