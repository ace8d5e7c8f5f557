"""JSON wire format of the messages sent by terminals: one object per event."""

OPERATOR_KEY = "Operador"

# Maps each event column to its JSON key, in the order senders write them. A dot marks a key nested in
# the operator object. Keys are case-sensitive, and the misspelling "TipoEtapaNoCliclo" is part of the format.
KEYS = {
    "event_id": "id",
    "origin": "Origem",
    "process": "Processo",
    "channel": "Canal",
    "stage": "Etapa",
    "lot_id": "IdentificadorExterno",
    "status": "Status",
    "operator_id": "Operador.Id",
    "operator_name": "Operador.Nome",
    "item_count": "QuantidadeItens",
    "stage_position": "TipoEtapaNoCliclo",
    "event_ts": "DataHoraEvento",
}

INTEGER_COLUMNS = ("origin", "status", "item_count", "stage_position")
TOP_LEVEL_KEYS = {column: key for column, key in KEYS.items() if "." not in key}
OPERATOR_KEYS = {
    column: key.partition(".")[2] for column, key in KEYS.items() if "." in key
}
