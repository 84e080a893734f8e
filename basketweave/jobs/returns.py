"""Preprocessing job that nets returns against purchases before basket mining."""

from pyspark.sql import DataFrame

from basketweave.functions.money import POS_AMOUNT
from basketweave.operators.returns import match_returns
from basketweave.runtime.scratch import keeps_only_result
from basketweave.sources.table_store import Table, TableStore

_KEY_COLUMNS = {"customer_id": "bigint", "product_id": "bigint"}
_UNIT_COLUMNS = dict.fromkeys(("units", "returned_units", "net_units"), POS_AMOUNT)

NET_PURCHASES = Table(
    "net_purchases",
    _KEY_COLUMNS | {"purchase_date": "date"} | _UNIT_COLUMNS,
    bucket_by="customer_id",
)
UNMATCHED_RETURNS = Table(
    "unmatched_returns",
    _KEY_COLUMNS
    | {
        "time_id": "bigint",
        "return_date": "date",
        "units": POS_AMOUNT,
        "reason": "string",
    },
    partition_by="reason",
)


@keeps_only_result
def net_out_returns(lines: DataFrame, store: TableStore) -> DataFrame:
    """Write net purchases and unmatched returns from dated sales lines, and return the matches.

    Both tables are overwritten in a single commit, so they always reflect the same input.
    """
    match_result = match_returns(lines)
    with store.commit() as commit:
        commit.replace(NET_PURCHASES, match_result.purchases)
        commit.replace(UNMATCHED_RETURNS, match_result.set_aside)
    return match_result.matches
