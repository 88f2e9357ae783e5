"""Patterns in an account's dealings: refunds, recurring payments, double charges and unusual purchases.

All read raw transactions and compare merchants and categories as exact text.
None forms pairs of an account's transactions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.functions import calendar as cal
from ledgerframe.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerframe.session import stored

DEALINGS = ["account_id", "merchant", "category"]


def match_refunds(raw_transactions: DataFrame, broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Every refund with the purchase it most likely reverses, or with NULLs when there is none.

    That is the latest purchase at the same merchant, on or before the day of
    the refund, of at least the sum refunded; of purchases on that day the one
    with the smallest amount, then with the smallest id.  Records delivered
    several times count once, and a purchase may match several refunds.

    The search goes by day first.  The largest purchase of each day tells
    whether the day has a match, so a refund looks through one short list of
    days, however many purchases there are.  The purchases of the day found and
    its refunds are then sorted by amount, and each refund takes the purchase
    last passed.
    """
    records = raw_transactions.select(*schemas.TRANSACTION_FILE_COLUMNS)
    refunds = stored(records.where(F.col("amount") < 0).distinct().withColumn("sum_refunded", -F.col("amount")))

    # Few accounts get refunds, so most purchases leave before they are grouped.
    refunded = broadcast_if_small(refunds.select(*DEALINGS).na.drop().distinct(), broadcast_bytes)
    purchases = records.where((F.col("amount") > 0) & F.col("txn_date").isNotNull()).join(refunded, DEALINGS, "left_semi")
    offers = stored(purchases.groupBy(*DEALINGS, F.col("txn_date").alias("purchase_date"), "amount").agg(F.min("txn_id").alias("purchase_txn_id")))

    largest = offers.groupBy(*DEALINGS, "purchase_date").agg(F.max("amount").alias("largest"))
    days = largest.groupBy(*DEALINGS).agg(F.collect_list(F.struct("purchase_date", "largest")).alias("days"))
    fitting = F.filter("days", lambda day: (day["purchase_date"] <= F.col("txn_date")) & (day["largest"] >= F.col("sum_refunded")))
    dated = refunds.join(days, DEALINGS, "left").withColumn("purchase_date", F.array_max(fitting)["purchase_date"]).drop("days")

    matched = dated.where(F.col("purchase_date").isNotNull())
    columns = [*refunds.columns, "purchase_date"]
    entries = matched.select(*columns, F.lit(None).cast("struct<purchase_txn_id: bigint, purchase_amount: decimal(18,2)>").alias("offer")).unionByName(
        offers.select(*DEALINGS, "purchase_date", F.col("amount").alias("sum_refunded"),
                      F.struct("purchase_txn_id", F.col("amount").alias("purchase_amount")).alias("offer")), allowMissingColumns=True)
    falling = Window.partitionBy(*DEALINGS, "purchase_date").orderBy(F.desc("sum_refunded"), F.col("offer").isNull())
    found = entries.withColumn("passed", F.last("offer", ignorenulls=True).over(falling)).where(F.col("offer").isNull()).select(*columns, "passed.*")
    unmatched = dated.where(F.col("purchase_date").isNull())
    return found.unionByName(unmatched, allowMissingColumns=True).select(
        "txn_id", *DEALINGS, "txn_date", "amount", "purchase_txn_id", "purchase_date", "purchase_amount")


def recurring_payments(raw_transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Merchants that an account paid in at least ``min_months`` consecutive months: one row per unbroken run.

    Only positive amounts count, and records delivered several times count once.
    Payments are summed per month first; a run's months then have the same
    distance between their number and their rank, whatever the run's length.
    """
    needed = [*DEALINGS, "txn_date"]
    payments = raw_transactions.where(F.col("amount") > 0).select(*schemas.TRANSACTION_FILE_COLUMNS).na.drop(subset=needed).distinct()
    months = payments.groupBy(*DEALINGS, cal.month_start(F.col("txn_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("spend"))
    number = F.year("month") * 12 + F.month("month")
    runs = months.withColumn("run", number - F.row_number().over(Window.partitionBy(*DEALINGS).orderBy("month"))).groupBy(*DEALINGS, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("payments").alias("payments"), F.sum("spend").cast("decimal(28,2)").alias("total_spend"))
    return runs.where(F.col("months") >= min_months).drop("run")


def double_charges(raw_transactions: DataFrame, max_days: int = 3) -> DataFrame:
    """Purchases that an account was probably charged for twice, each with the charge it repeats.

    A charge repeats another of the same account, merchant, category and amount
    but with another id, made up to ``max_days`` days earlier or on the same day
    with a smaller id; of several, the latest.  Records delivered several times
    are one charge.

    Equal charges are compared within blocks of days, so that an account's
    favourite purchase doesn't meet in one task.  The last charges of a block
    are seen in the next one too.
    """
    needed = [*DEALINGS, "txn_date"]
    charges = raw_transactions.where(F.col("amount") > 0).select("txn_id", *needed, "amount").na.drop(subset=needed).distinct()
    block_days = 10 * (max_days + 1)

    def block(days_later: int) -> Column:
        return F.floor((F.unix_date("txn_date") + days_later) / block_days)

    blocked = charges.withColumn("own", block(0)).withColumn("block", F.explode(F.array_distinct(F.array("own", block(max_days)))))
    in_order = Window.partitionBy(*DEALINGS, "amount", "block").orderBy("txn_date", "txn_id")
    # An id can stand on several days; it has at most max_days rows between a charge and the one it repeats.
    before = [F.lag(F.struct("txn_id", "txn_date"), back).over(in_order) for back in range(1, max_days + 2)]
    names = [f"before_{at}" for at in range(len(before))]
    earlier = F.coalesce(*[F.when(F.col(name)["txn_id"] != F.col("txn_id"), F.col(name)) for name in names])
    found = blocked.select("*", *[column.alias(name) for column, name in zip(before, names)]).withColumn("earlier", earlier)
    repeats = found.where((F.col("own") == F.col("block")) & (F.datediff("txn_date", F.col("earlier")["txn_date"]) <= max_days))
    return repeats.select("txn_id", *needed, "amount", F.col("earlier")["txn_id"].alias("earlier_txn_id"), F.col("earlier")["txn_date"].alias("earlier_date"))


def unusual_transactions(raw_transactions: DataFrame, factor: int = 10, min_purchases: int = 10,
                         broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Purchases of more than ``factor`` times what the account typically spends in the category.

    ``typical_amount`` is the exact median of the account's purchases there, of
    which there must be at least ``min_purchases``.  Records delivered several
    times count once.

    The median is found from the number of purchases of each amount, so a busy
    account arrives as its distinct amounts.  Purchases are compared with it
    where they are read, and only the unusual ones are gathered.
    """
    group = ["account_id", "category"]
    records = raw_transactions.where((F.col("amount") > 0) & F.col("account_id").isNotNull() & F.col("category").isNotNull()) \
        .select("txn_id", "account_id", "merchant", "category", "txn_date", "amount")
    amounts = records.distinct().groupBy(*group, "amount").agg(F.count(F.lit(1)).alias("purchases"))
    rising = amounts.withColumn("so_far", F.sum("purchases").over(Window.partitionBy(*group).orderBy("amount"))) \
        .withColumn("all", F.sum("purchases").over(Window.partitionBy(*group)))
    # The middle purchase, or the two around the middle.
    lower, upper = (F.min(F.when(2 * F.col("so_far") >= F.col("all") + beyond, F.col("amount"))) for beyond in (0, 1))
    typical = rising.where(F.col("all") >= min_purchases).groupBy(*group).agg(
        ((lower + upper) * F.lit(Decimal("0.5"))).cast("decimal(19,3)").alias("typical_amount"))
    compared = records.join(broadcast_if_small(stored(typical), broadcast_bytes), group)
    return compared.where(F.col("amount") > factor * F.col("typical_amount")).select(*records.columns, "typical_amount").distinct()
