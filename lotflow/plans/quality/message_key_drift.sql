WITH $queue, $decoded,
sent AS (
    SELECT received_at, message_id IN (SELECT message_id FROM decoded WHERE fault IS NULL) AS accepted,
           list_distinct(list_concat(json_keys(doc), ['Operador.' || k FOR k IN json_keys(doc, 'Operador')])) AS sent_keys,
           ['Origem', 'Status', 'QuantidadeItens', 'TipoEtapaNoCliclo'] AS integer_keys,
           integer_keys || ['id', 'Processo', 'Canal', 'Etapa', 'IdentificadorExterno', 'DataHoraEvento',
                            'Operador', 'Operador.Id', 'Operador.Nome'] AS known
    FROM documents WHERE doc IS NOT NULL
),
findings AS (
    SELECT unnest([k FOR k IN sent_keys IF NOT list_contains(known, k)]) AS message_key, 'ignored' AS finding, * FROM sent
    UNION ALL
    SELECT unnest([k FOR k IN integer_keys IF NOT list_contains(sent_keys, k)]), 'defaulted', * FROM sent WHERE accepted
)
SELECT message_key, finding, count(*) FILTER (accepted) AS accepted_messages, count(*) FILTER (NOT accepted) AS rejected_messages,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       any_value([k FOR k IN known IF upper(k) = upper(message_key) AND k <> message_key][1]) AS resembles
FROM findings GROUP BY message_key, finding
