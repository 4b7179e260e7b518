"""Column expressions shared by the jobs: account names, assets, codes."""

from ledgerflow.functions.assets import split_asset
from ledgerflow.functions.codes import hex_to_binary, status_code
from ledgerflow.functions.names import id_to_name, name_round_trips, name_to_id

__all__ = [
    "hex_to_binary",
    "id_to_name",
    "name_round_trips",
    "name_to_id",
    "split_asset",
    "status_code",
]
