from seqflow.sources.tables import (READINGS, READINGS_SCHEMA, SCHEMAS, SMOKE,
                                    SMOKE_SCHEMA, TRANSACTIONS,
                                    TRANSACTIONS_SCHEMA, TRIPLES,
                                    TRIPLES_SCHEMA, read_table,
                                    read_table_stream, reading_is_valid,
                                    reading_reject_reason, rejected_readings,
                                    rejected_smoke_levels, rejected_transactions,
                                    rejected_triples, smoke_is_valid,
                                    smoke_level, smoke_levels, table_path,
                                    transactions, triple_is_usable,
                                    usable_triples, valid_reading_rows,
                                    valid_readings)

__all__ = [
    "READINGS", "READINGS_SCHEMA", "SCHEMAS", "SMOKE", "SMOKE_SCHEMA", "TRANSACTIONS",
    "TRANSACTIONS_SCHEMA", "TRIPLES", "TRIPLES_SCHEMA", "read_table", "read_table_stream",
    "reading_is_valid", "reading_reject_reason", "rejected_readings", "rejected_smoke_levels",
    "rejected_transactions", "rejected_triples", "smoke_is_valid", "smoke_level", "smoke_levels",
    "table_path", "transactions", "triple_is_usable", "usable_triples", "valid_reading_rows",
    "valid_readings",
]
