"""One entry function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw tables as ``<name>.parquet``: raw_transactions,
raw_accounts, merchant_catalogue and txn_files.  Jobs that write keep their
output under the session's shared checkpoint folder (see
:mod:`ledgerframe.session`); each returns a DataFrame describing its result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.plans import (approx, audits, categorize, clean, cube, export, history, incremental, patterns, quality, refresh, reports,
                               segments, sharing, synth, views, withdrawals)
from ledgerframe.plans.warehouse import Warehouse
from ledgerframe.plans.warehouse import build_warehouse as _build_warehouse
from ledgerframe.session import checkpoint_root, run_folder
from ledgerframe.sources import landed, published
from ledgerframe.sources.tables import read_tables_dir, register_views
from ledgerframe.sources.tables import scan_table as _scan_table


# Reports written at the same time by the refresh job.
REFRESH_THREADS = 4
# Session setting with the key for account codes; Spark hides settings named "secret" in its logs.
SHARING_SECRET = "ledgerframe.sharing.secret"


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, tables_dir)


def _shared(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/ledgerframe/{name}"


def _own(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A shared folder for one input only, so that loads of different tables never mix."""
    return f"{_shared(spark, name)}/{sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


# -- sources and model ------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register raw_transactions by name and read it back whole."""
    register_views({"raw_transactions": read_tables_dir(spark, tables_dir, "raw_transactions")})
    return _scan_table(spark, "raw_transactions", alias="t")


def build_dim_account(spark, tables_dir):
    return _wh(spark, tables_dir).dim_account()


def build_dim_merchant(spark, tables_dir):
    return _wh(spark, tables_dir).dim_merchant()


def build_fact(spark, tables_dir):
    return _wh(spark, tables_dir).fact()


def build_warehouse(spark, tables_dir):
    return _build_warehouse(_wh(spark, tables_dir), _shared(spark, "warehouse"))


def register_warehouse_views(spark, tables_dir):
    return views.register_warehouse_views(_wh(spark, tables_dir))


def export_warehouse_csv(spark, tables_dir):
    return export.export_warehouse_csv(_wh(spark, tables_dir), _shared(spark, "exports"))


def synth_transactions(spark, tables_dir):
    return synth.synth_transactions(spark, read_tables_dir(spark, tables_dir, "merchant_catalogue"), seed=42)


def generate_source_data(spark, tables_dir):
    catalogue = read_tables_dir(spark, tables_dir, "merchant_catalogue")
    return synth.generate_source_data(spark, catalogue, _shared(spark, "generated"), seed=42)


def load_transaction_files(spark, tables_dir):
    """Parse the landed lines once, store valid rows and quarantined lines, append new files to the raw table."""
    lines = read_tables_dir(spark, tables_dir, "txn_files")
    root = _own(spark, "loaded", tables_dir)
    version = published.new_version()
    landed.write_parsed(landed.parse_lines(lines), published.version_path(root, version, "parsed"))
    published.commit(spark, root, version, ["parsed"])
    stored = landed.stored_parsed(spark, published.version_path(root, version, "parsed"))
    raw_path = f"{root}/raw_transactions"
    try:
        existing = spark.read.schema(landed.LOADED).parquet(raw_path)
        existing.limit(1).count()
    except Exception as exc:  # the table is created by the first load
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    landed.append_to_raw(landed.valid_rows(stored), existing, raw_path)
    return landed.valid_rows(stored)


def refresh_warehouse_from_files(spark, tables_dir):
    lines = read_tables_dir(spark, tables_dir, "txn_files")
    return refresh.refresh_from_files(_wh(spark, tables_dir), lines, _own(spark, "refreshed", tables_dir))


def build_clean_transactions(spark, tables_dir):
    catalogue = read_tables_dir(spark, tables_dir, "merchant_catalogue")
    return clean.build_clean_transactions(_wh(spark, tables_dir), catalogue, _own(spark, "clean", tables_dir))


def withdraw_deliveries(spark, tables_dir):
    """Store the warehouse of the given tables, then take the export files of November 2024 back out of it."""
    root = run_folder(spark, "withdrawals")
    _build_warehouse(_wh(spark, tables_dir), root)
    return withdrawals.withdraw_deliveries(spark, root, "bank_export/2024/11")


def publish_shareable_transactions(spark, tables_dir):
    """Account codes come from the key in the session's settings; without one, every copy gets codes of its own."""
    key = spark.conf.get(SHARING_SECRET, None) or token_hex(32)
    return sharing.publish_shareable_transactions(read_tables_dir(spark, tables_dir, "raw_transactions"), key.encode(),
                                                  _own(spark, "shared", tables_dir), min_accounts=5)


def categorize_transactions(spark, tables_dir):
    return categorize.categorize_transactions(read_tables_dir(spark, tables_dir, "raw_transactions"),
                                              read_tables_dir(spark, tables_dir, "merchant_catalogue"))


def segment_accounts(spark, tables_dir):
    return segments.segment_accounts(read_tables_dir(spark, tables_dir, "raw_transactions"),
                                     read_tables_dir(spark, tables_dir, "merchant_catalogue"), segments=5)


def forecast_category_spend(spark, tables_dir):
    return history.forecast_category_spend(_wh(spark, tables_dir), months=3)


def incremental_fact_refresh(spark, tables_dir):
    wh = _wh(spark, tables_dir)
    return incremental.refresh_in_runs(spark, run_folder(spark, "fact-refresh"), wh.raw_transactions,
                                       wh.raw_accounts, runs=4)


def refresh_reports(spark, tables_dir):
    """Recompute every spending report and store each as its own table in one committed version.

    Most reports are totals by day, merchant, account or month; they share sums
    that are made once, so the transactions are not read again for each.
    """
    wh = _wh(spark, tables_dir)
    root = _shared(spark, "reports")
    version = published.new_version()
    names = sorted(REPORTS)
    wh.share_sums()
    wh.dim_merchant()

    def store(name: str) -> None:
        REPORTS[name](wh).write.parquet(published.version_path(root, version, name))

    # Reports are small independent jobs; submitting several at once keeps the executors busy.
    with ThreadPoolExecutor(max_workers=REFRESH_THREADS) as pool:
        for done in [pool.submit(store, name) for name in names]:
            done.result()
    published.commit(spark, root, version, names)
    out = None
    for name in names:
        one = spark.read.parquet(published.version_path(root, version, name)).agg(
            F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# -- checks -------------------------------------------------------------------------------------

def check_row_count(spark, tables_dir):
    return quality.check_row_count(_wh(spark, tables_dir))


def check_null_keys(spark, tables_dir):
    """Counted on the raw tables; the stored fact is checked whenever it is built."""
    return quality.count_rows(_wh(spark, tables_dir)).select("null_accounts", "null_merchants", "null_dates")


def check_orphans(spark, tables_dir):
    return quality.check_orphans(_wh(spark, tables_dir))


def list_orphan_transactions(spark, tables_dir):
    return quality.list_orphan_transactions(_wh(spark, tables_dir))


def spot_check(spark, tables_dir):
    return quality.spot_check(_wh(spark, tables_dir), n=5)


def check_dimension(spark, tables_dir):
    return quality.check_dimensions(_wh(spark, tables_dir))


def validate_warehouse(spark, tables_dir):
    return quality.validate_warehouse(_wh(spark, tables_dir))


# -- raw-data audits ---------------------------------------------------------------------------

def dedupe_transactions(spark, tables_dir):
    return audits.dedupe_transactions(read_tables_dir(spark, tables_dir, "raw_transactions"))


def profile_transactions(spark, tables_dir):
    return audits.profile_transactions(read_tables_dir(spark, tables_dir, "raw_transactions"))


def duplicate_account_keys(spark, tables_dir):
    return audits.duplicate_account_keys(read_tables_dir(spark, tables_dir, "raw_accounts"))


def merchant_category_conflicts(spark, tables_dir):
    return audits.merchant_category_conflicts(read_tables_dir(spark, tables_dir, "raw_transactions"))


def unknown_merchants(spark, tables_dir):
    return audits.unknown_merchants(read_tables_dir(spark, tables_dir, "raw_transactions"),
                                    read_tables_dir(spark, tables_dir, "merchant_catalogue"))


def conform_merchants(spark, tables_dir):
    return audits.conform_merchants(read_tables_dir(spark, tables_dir, "raw_transactions"),
                                    read_tables_dir(spark, tables_dir, "merchant_catalogue"))


def dormant_accounts(spark, tables_dir):
    return audits.dormant_accounts(read_tables_dir(spark, tables_dir, "raw_transactions"),
                                   read_tables_dir(spark, tables_dir, "raw_accounts"))


def source_file_audit(spark, tables_dir):
    return audits.source_file_audit(read_tables_dir(spark, tables_dir, "raw_transactions"))


# -- reports ------------------------------------------------------------------------------------

REPORTS = {
    "top_merchants_in_quarter": lambda wh: reports.top_merchants_in_quarter(wh, "Q3", n=3, year=2024),
    "account_summary": reports.account_summary,
    "spend_by_account_type_quarter": lambda wh: reports.spend_by_account_type_quarter(wh, 2024),
    "top_merchants_per_category": lambda wh: reports.top_merchants_per_category(wh, 2),
    "month_name_trend": lambda wh: reports.month_name_trend(wh, 2024),
    "rank_transactions": reports.rank_transactions,
    "top_transaction_per_account": reports.top_transaction_per_account,
    "transaction_deltas": reports.transaction_deltas,
    "monthly_spend": reports.monthly_spend,
    "spend_by_weekday": reports.spend_by_weekday,
    "merchant_ranking": reports.merchant_ranking,
    "month_over_month": reports.month_over_month,
    "top_percentile_accounts": reports.top_percentile_accounts,
    "merchant_ranking_subquery": reports.merchant_ranking_subquery,
    "category_summary": reports.category_summary,
    "active_accounts": lambda wh: reports.active_accounts(wh, 50),
    "top_accounts_per_category": lambda wh: reports.top_accounts_per_category(wh, 3),
    "peak_month_per_account": reports.peak_month_per_account,
    "spending_tiers": lambda wh: reports.spending_tiers(wh, 10000, 3000),
    "running_monthly_spend": reports.running_monthly_spend,
    "peak_day_per_account_type": lambda wh: reports.peak_day_per_account_type(wh, 2024),
    "daily_spend": reports.daily_spend,
    "monthly_category_spend": reports.monthly_category_spend,
    "category_month_over_month": reports.category_month_over_month,
    "account_monthly_statement": reports.account_monthly_statement,
    "quarter_over_quarter": reports.quarter_over_quarter,
    "year_over_year_monthly": reports.year_over_year_monthly,
    "weekend_weekday_spend": reports.weekend_weekday_spend,
    "account_category_share": reports.account_category_share,
    "merchant_share_of_category": reports.merchant_share_of_category,
    "spending_tier_counts": lambda wh: reports.spending_tier_counts(wh, 10000, 3000),
    "account_activity_span": reports.account_activity_span,
    "top_transactions": lambda wh: reports.top_transactions(wh, 10),
    "account_type_monthly_spend": reports.account_type_monthly_spend,
    "refund_summary": reports.refund_summary,
    "late_load_profile": reports.late_load_profile,
    "conformed_category_spend": reports.conformed_category_spend,
    "approx_top_percentile_accounts": approx.approx_top_percentile_accounts,
    "approx_distinct_accounts_per_merchant": approx.approx_distinct_accounts_per_merchant,
    "approx_median_amount_by_category": approx.approx_median_amount_by_category,
    "approx_monthly_active_accounts": approx.approx_monthly_active_accounts,
    "late_load_percentiles": approx.late_load_percentiles,
    "account_cohort_retention": history.account_cohort_retention,
    "spend_restatement": history.spend_restatement,
    "explain_monthly_change": history.explain_monthly_change,
    "conformed_merchant_monthly_spend": lambda wh: reports.conformed_merchant_monthly_spend(wh, wh.merchant_catalogue()),
    "merchant_decline": lambda wh: reports.merchant_decline(wh, wh.merchant_catalogue()),
}


def top_merchants_in_quarter(spark, tables_dir):
    return REPORTS["top_merchants_in_quarter"](_wh(spark, tables_dir))


def account_summary(spark, tables_dir):
    return reports.account_summary(_wh(spark, tables_dir))


def spend_by_account_type_quarter(spark, tables_dir):
    return REPORTS["spend_by_account_type_quarter"](_wh(spark, tables_dir))


def top_merchants_per_category(spark, tables_dir):
    return REPORTS["top_merchants_per_category"](_wh(spark, tables_dir))


def month_name_trend(spark, tables_dir):
    return REPORTS["month_name_trend"](_wh(spark, tables_dir))


def rank_transactions(spark, tables_dir):
    return reports.rank_transactions(_wh(spark, tables_dir))


def top_transaction_per_account(spark, tables_dir):
    return reports.top_transaction_per_account(_wh(spark, tables_dir))


def transaction_deltas(spark, tables_dir):
    return reports.transaction_deltas(_wh(spark, tables_dir))


def monthly_spend(spark, tables_dir):
    return reports.monthly_spend(_wh(spark, tables_dir))


def spend_by_weekday(spark, tables_dir):
    return reports.spend_by_weekday(_wh(spark, tables_dir))


def merchant_ranking(spark, tables_dir):
    return reports.merchant_ranking(_wh(spark, tables_dir))


def month_over_month(spark, tables_dir):
    return reports.month_over_month(_wh(spark, tables_dir))


def top_percentile_accounts(spark, tables_dir):
    return reports.top_percentile_accounts(_wh(spark, tables_dir))


def merchant_ranking_subquery(spark, tables_dir):
    return reports.merchant_ranking_subquery(_wh(spark, tables_dir))


def category_summary(spark, tables_dir):
    return reports.category_summary(_wh(spark, tables_dir))


def active_accounts(spark, tables_dir):
    return REPORTS["active_accounts"](_wh(spark, tables_dir))


def top_accounts_per_category(spark, tables_dir):
    return REPORTS["top_accounts_per_category"](_wh(spark, tables_dir))


def peak_month_per_account(spark, tables_dir):
    return reports.peak_month_per_account(_wh(spark, tables_dir))


def spending_tiers(spark, tables_dir):
    return REPORTS["spending_tiers"](_wh(spark, tables_dir))


def running_monthly_spend(spark, tables_dir):
    return reports.running_monthly_spend(_wh(spark, tables_dir))


def peak_day_per_account_type(spark, tables_dir):
    return REPORTS["peak_day_per_account_type"](_wh(spark, tables_dir))


def daily_spend(spark, tables_dir):
    return reports.daily_spend(_wh(spark, tables_dir))


def monthly_category_spend(spark, tables_dir):
    return reports.monthly_category_spend(_wh(spark, tables_dir))


def category_month_over_month(spark, tables_dir):
    return reports.category_month_over_month(_wh(spark, tables_dir))


def account_monthly_statement(spark, tables_dir):
    return reports.account_monthly_statement(_wh(spark, tables_dir))


def quarter_over_quarter(spark, tables_dir):
    return reports.quarter_over_quarter(_wh(spark, tables_dir))


def year_over_year_monthly(spark, tables_dir):
    return reports.year_over_year_monthly(_wh(spark, tables_dir))


def weekend_weekday_spend(spark, tables_dir):
    return reports.weekend_weekday_spend(_wh(spark, tables_dir))


def account_category_share(spark, tables_dir):
    return reports.account_category_share(_wh(spark, tables_dir))


def merchant_share_of_category(spark, tables_dir):
    return reports.merchant_share_of_category(_wh(spark, tables_dir))


def spending_tier_counts(spark, tables_dir):
    return REPORTS["spending_tier_counts"](_wh(spark, tables_dir))


def account_activity_span(spark, tables_dir):
    return reports.account_activity_span(_wh(spark, tables_dir))


def top_transactions(spark, tables_dir):
    return REPORTS["top_transactions"](_wh(spark, tables_dir))


def account_type_monthly_spend(spark, tables_dir):
    return reports.account_type_monthly_spend(_wh(spark, tables_dir))


def approx_top_percentile_accounts(spark, tables_dir):
    return approx.approx_top_percentile_accounts(_wh(spark, tables_dir))


def approx_distinct_accounts_per_merchant(spark, tables_dir):
    return approx.approx_distinct_accounts_per_merchant(_wh(spark, tables_dir))


def approx_median_amount_by_category(spark, tables_dir):
    return approx.approx_median_amount_by_category(_wh(spark, tables_dir))


def approx_monthly_active_accounts(spark, tables_dir):
    return approx.approx_monthly_active_accounts(_wh(spark, tables_dir))


def refund_summary(spark, tables_dir):
    return reports.refund_summary(_wh(spark, tables_dir))


def late_load_profile(spark, tables_dir):
    return reports.late_load_profile(_wh(spark, tables_dir))


def conformed_category_spend(spark, tables_dir):
    return reports.conformed_category_spend(_wh(spark, tables_dir))


def account_type_conformance(spark, tables_dir):
    return audits.account_type_conformance(read_tables_dir(spark, tables_dir, "raw_accounts"))


def late_load_percentiles(spark, tables_dir):
    return approx.late_load_percentiles(_wh(spark, tables_dir))


def conformed_merchant_monthly_spend(spark, tables_dir):
    return reports.conformed_merchant_monthly_spend(_wh(spark, tables_dir),
                                                    read_tables_dir(spark, tables_dir, "merchant_catalogue"))


def merchant_decline(spark, tables_dir):
    return reports.merchant_decline(_wh(spark, tables_dir), read_tables_dir(spark, tables_dir, "merchant_catalogue"))


# -- patterns and history -------------------------------------------------------------------------

def match_refunds(spark, tables_dir):
    return patterns.match_refunds(read_tables_dir(spark, tables_dir, "raw_transactions"))


def recurring_payments(spark, tables_dir):
    return patterns.recurring_payments(read_tables_dir(spark, tables_dir, "raw_transactions"), min_months=3)


def build_dashboard_cube(spark, tables_dir):
    return cube.build_dashboard_cube(_wh(spark, tables_dir), _shared(spark, "dashboard"))


def account_cohort_retention(spark, tables_dir):
    return history.account_cohort_retention(_wh(spark, tables_dir))


def spend_restatement(spark, tables_dir):
    return history.spend_restatement(_wh(spark, tables_dir))


def explain_monthly_change(spark, tables_dir):
    return history.explain_monthly_change(_wh(spark, tables_dir))


def double_charges(spark, tables_dir):
    return patterns.double_charges(read_tables_dir(spark, tables_dir, "raw_transactions"), max_days=3)


def unusual_transactions(spark, tables_dir):
    return patterns.unusual_transactions(read_tables_dir(spark, tables_dir, "raw_transactions"), factor=10, min_purchases=10)
