"""Schemas and row conventions for the tables that the jobs read."""

from dataclasses import dataclass
from datetime import datetime

# Sentinel effective_to value for open-ended (current) history rows.
OPEN_END = datetime(5999, 12, 1)

_CLIENT_FIELDS = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth timestamp_ntz, passport_num string, passport_valid_to timestamp_ntz, "
    "phone string"
)
_TERMINAL_FIELDS = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
_AUDIT_FIELDS = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_VALIDITY_FIELDS = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int"
)
_FILE_FIELDS = "file_name string, file_date date"

SCHEMAS = {
    # Operational database: current snapshot, one row per key.
    "src_clients": f"{_CLIENT_FIELDS}, {_AUDIT_FIELDS}",
    "src_accounts": f"account string, valid_to timestamp_ntz, client string, {_AUDIT_FIELDS}",
    "src_cards": f"card_num string, account string, {_AUDIT_FIELDS}",
    # Landing files: one record per text line or spreadsheet row.
    "transaction_lines": f"{_FILE_FIELDS}, line_no bigint, line_text string",
    "terminal_sheets": f"{_FILE_FIELDS}, row_no bigint, {_TERMINAL_FIELDS}",
    "blacklist_sheets": f"{_FILE_FIELDS}, row_no bigint, entry_dt timestamp_ntz, passport_num string",
    # Warehouse dimension and fact tables.
    "dim_clients_hist": f"{_CLIENT_FIELDS}, {_VALIDITY_FIELDS}",
    "dim_accounts_hist": f"account_num string, valid_to timestamp_ntz, client string, {_VALIDITY_FIELDS}",
    "dim_cards_hist": f"card_num string, account_num string, {_VALIDITY_FIELDS}",
    "dim_terminals_hist": f"{_TERMINAL_FIELDS}, {_VALIDITY_FIELDS}",
    "fct_transactions": (
        "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
        "amt decimal(18,2), oper_result string, terminal string"
    ),
    "fct_blacklist": "passport_num string, entry_dt timestamp_ntz",
}

WAREHOUSE_TABLES = tuple(name for name in SCHEMAS if name.startswith(("dim_", "fct_")))


def get_table_columns(table: str) -> list[str]:
    """Return the column names of a table in ``SCHEMAS``, in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


VALIDITY_COLUMNS = ["effective_from", "effective_to", "deleted_flg"]
TRANSACTION_COLUMNS = get_table_columns("fct_transactions")

# Sort orders are ascending with nulls last, with enough tie-breakers that only duplicates tie.
TRANSACTION_ORDER = [
    "trans_date",
    *(c for c in TRANSACTION_COLUMNS if c != "trans_date"),
]
LINE_ORDER = ["file_date", "file_name", "line_no"]
SHEET_ORDER = ["file_date", "file_name", "row_no"]


@dataclass(frozen=True)
class Entity:
    """An entity tracked in the warehouse as a type 2 slowly changing dimension (SCD2)."""

    name: str

    @property
    def source(self) -> str:
        return f"src_{self.name}"

    @property
    def history(self) -> str:
        return f"dim_{self.name}_hist"

    @property
    def columns(self) -> list[str]:
        return get_table_columns(self.history)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return [c for c in self.columns[1:] if c not in VALIDITY_COLUMNS]

    @property
    def version_order(self) -> list[str]:
        return [
            "effective_from",
            "deleted_flg",
            "effective_to",
            self.key,
            *self.attributes,
        ]


CARDS = Entity("cards")
ACCOUNTS = Entity("accounts")
CLIENTS = Entity("clients")
TERMINALS = Entity("terminals")

# Terminals arrive as workbooks; the other three come from the operational database.
SOURCE_ENTITIES = (CARDS, ACCOUNTS, CLIENTS)
ENTITIES = (*SOURCE_ENTITIES, TERMINALS)


class LoadRefused(Exception):
    """Raised when the input fails validation. No data has been published."""
