-- Decodes `messages`. It assumes that no object repeats a key; the unit tests cover that case.
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM messages
),
extracted AS (
    SELECT *,
           doc ->> '/id' AS event_id, doc ->> '/Processo' AS process, doc ->> '/Canal' AS channel,
           doc ->> '/Etapa' AS stage, doc ->> '/IdentificadorExterno' AS lot_id,
           doc ->> '/Operador/Id' AS operator_id, doc ->> '/Operador/Nome' AS operator_name,
           [CASE WHEN json_type(doc, path) IS NULL THEN 0
                 WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> path AS INTEGER)
                 WHEN repair AND json_type(doc, path) = 'VARCHAR' AND regexp_full_match(doc ->> path, '-?[0-9]{1,9}')
                 THEN try_cast(doc ->> path AS INTEGER) END
            FOR path IN ['/Origem', '/Status', '/QuantidadeItens', '/TipoEtapaNoCliclo']] AS integers,
           [path FOR path IN ['/id', '/Processo', '/Canal', '/Etapa', '/IdentificadorExterno', '/Operador/Id',
                              '/Operador/Nome', '/DataHoraEvento']
            IF json_type(doc, path) NOT IN ('VARCHAR', 'NULL')] AS mistyped_texts,
           CASE WHEN json_type(doc, '/DataHoraEvento') = 'VARCHAR'
                THEN regexp_replace(doc ->> '/DataHoraEvento', '^(.{10}) ', if(repair, '\1T', '\1 ')) END AS time_text
    FROM documents
),
written AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,16})?)?'
                                                  || '(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?)?')
                THEN try_cast(left(regexp_extract(time_text, '^.{10}[T0-9:.]*'), 26) AS TIMESTAMP) END AS written_ts,
           ltrim(regexp_extract(time_text, 'T.*([+-]\d\d:\d\d)', 1), '+') AS shift
    FROM extracted
),
converted AS (
    SELECT *,
           CASE WHEN shift = '' THEN written_ts ELSE timezone('America/Sao_Paulo', timezone('UTC',
                written_ts - try_cast(shift || ':00' AS INTERVAL))) END AS local_ts,
           date_trunc('minute', local_ts)
               + to_milliseconds(round(floor(microsecond(local_ts) * 3 / 10000 + 0.5) * 10 / 3)::BIGINT) AS rounded_ts
    FROM written
),
decoded AS (
    SELECT *,
           integers[1] AS origin, integers[2] AS status, integers[3] AS item_count, integers[4] AS stage_position,
           CASE WHEN year(least(written_ts, local_ts)) >= 1753 AND year(rounded_ts) <= 9999 THEN local_ts END AS wall_ts,
           CASE WHEN wall_ts IS NOT NULL THEN rounded_ts END AS event_ts,
           wall_ts::DATE AS event_date, hour(wall_ts)::INTEGER AS event_hour,
           month(wall_ts)::INTEGER AS event_month, year(wall_ts)::INTEGER AS event_year,
           [event_id, process, channel, stage, lot_id, operator_id, operator_name] AS texts,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*null[ \t\r\n]*') THEN 'null_message'
                WHEN doc IS NULL THEN 'malformed_json'
                WHEN list_count(integers) < 4 OR len(mistyped_texts) > 0
                     OR json_type(doc, '/Operador') NOT IN ('OBJECT', 'NULL') THEN 'bad_type'
                WHEN list_count(texts) < 7 THEN 'missing_field'
                WHEN wall_ts IS NULL THEN 'bad_timestamp'
                WHEN list_bool_or([length(rtrim(texts[i], ' ')) > [36, 100, 50, 50, 100, 100, 150][i] FOR i IN range(1, 8)])
                THEN 'too_long' END AS fault
    FROM converted
)
