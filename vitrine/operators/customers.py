"""Customer master: the ERP customer extract conformed to the store's customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import settings
from vitrine.operators.relational import assign_row_ids, split_valid

CUSTOMER_COLUMNS = ["customer_code", "tax_id", "name", "email", "area_code", "phone", "status"]
# Column limits of the store's customer table; the first four may not be NULL.
LIMITS = [("customer_code", 50, True), ("tax_id", 20, True), ("name", 1000, True),
          ("email", 1000, False), ("area_code", 5, False), ("phone", 20, False),
          ("status", 20, True)]


def customer_master(extract: DataFrame, status: str = settings.CUSTOMER_ACTIVE,
                    first_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(loaded, rejected)``: every extract row marked with the status; rows within the
    table's limits get dense new ids in customer-code order, the others a reason."""
    rows = extract.select(*CUSTOMER_COLUMNS[:-1], F.lit(status).alias("status"))
    rules = []
    for c, limit, required in LIMITS:
        broken = F.length(F.col(c)) > limit
        if required:
            broken = F.col(c).isNull() | broken
        rules.append((c, broken))
    valid, rejected = split_valid(rows, rules)
    loaded = assign_row_ids(valid, ["customer_code", "tax_id"], "customer_id", first_id)
    return loaded.select("customer_id", *CUSTOMER_COLUMNS), rejected
