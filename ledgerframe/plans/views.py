"""Ad-hoc SQL over the warehouse: register the tables as views, then query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerframe.plans.warehouse import Warehouse

# The quarterly management report, written as SQL over the registered names.  Each
# fact row keeps the account row it was built from, so the account type is read
# through the same joins that define the fact rather than by joining the stored
# fact (which carries only account_id) to the accounts a second time.
QUARTERLY_SPEND_BY_ACCOUNT_TYPE_SQL = """
SELECT a.account_type,
       d.quarter,
       ROUND(SUM(t.amount), 0) AS total_spend
FROM raw_transactions t
JOIN dim_merchant m ON t.merchant = m.merchant_name AND t.category = m.category
JOIN dim_account a ON t.account_id = a.account_id
JOIN dim_date d ON t.txn_date = d.full_date
WHERE d.year = {year}
GROUP BY a.account_type, d.quarter
ORDER BY d.quarter, total_spend DESC NULLS LAST, a.account_type
"""


def register_warehouse_views(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Register the six tables as views, then answer the quarterly report as SQL over them."""
    wh.register()
    return wh.spark.sql(QUARTERLY_SPEND_BY_ACCOUNT_TYPE_SQL.format(year=int(year)))
