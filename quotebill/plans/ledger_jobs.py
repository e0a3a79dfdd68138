"""Jobs over the whole ledger and the stored agency counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.keys import audit_timestamp as audit_ts
from ..operators import counters as K
from ..operators import ledger_profile as L
from ..sources.tables import read_table


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_ledger")


def ledger_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per report type and ingestion month."""
    return L.ledger_quality_profile(_ledger(spark, root))


def ledger_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows landed more than once."""
    return L.ledger_duplicate_rows(_ledger(spark, root))


def quote_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each quote's history: first order, updates, binding and days to bind."""
    return L.quote_lifecycle(_ledger(spark, root))


def quote_producer_moves(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that change agency between successive ledger rows."""
    return L.quote_producer_moves(_ledger(spark, root))


def charge_accrual(spark: SparkSession, root: str) -> DataFrame:
    """Charges at request, quote and agency-month level along the ledger's history."""
    return L.charge_accrual(_ledger(spark, root))


def composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """Store keys and partition labels of each ledger row."""
    return L.composite_keys(_ledger(spark, root))


def approx_quotes_per_producer_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct quotes per agency, type and order month."""
    return L.approx_quotes_per_producer_month(_ledger(spark, root))


def approx_driver_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of per-quote drivers and charges per type and order month."""
    return L.approx_driver_quantiles(_ledger(spark, root))


def approx_heavy_producers(spark: SparkSession, root: str) -> DataFrame:
    """Agencies holding more than 1% of an ingestion month's ledger rows."""
    return L.approx_heavy_producers(_ledger(spark, root))


def counters_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored agency counters compared with counters recomputed from the ledger."""
    return K.counters_reconciliation(_ledger(spark, root), read_table(spark, root, "producer_counters"))


def bind_ratio_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Agency bind-ratio lookups answered from the stored counters."""
    return K.bind_ratio_lookup(read_table(spark, root, "bind_lookups"), read_table(spark, root, "producer_counters"))


def audit_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Change event times as New York wall-clock audit key text."""
    changes = read_table(spark, root, "item_changes")
    return changes.select("record_id", "created_at", audit_ts(changes["created_at"]).alias("audit_sk"))
