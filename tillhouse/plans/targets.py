"""Maintain the monthly regional targets used by the target report and the target stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.etl.records import BAD_TYPE, MALFORMED, MISSING_REQUIRED
from tillhouse.functions.csv_text import misfits, parse
from tillhouse.functions.logic import any_of
from tillhouse.plans.star_schema import REGION_TARGETS
from tillhouse.schema import Field
from tillhouse.sources.csv_files import read_csv_as_text
from tillhouse.sources.delivery import DeliveryError
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

TARGET_QUARANTINE = "target_quarantine"

_FIELDS = (
    Field("region", "string"),
    Field("target_month", "date"),
    Field("monthly_target", "bigint"),
)
_KEY = ["region", "target_month"]


def _upsert_rows(
    warehouse: Warehouse, table: str, df: DataFrame, keys_to_replace: DataFrame
) -> DataFrame:
    """Replace the rows matching ``keys_to_replace`` with ``df``, creating the table if it does not exist."""
    if warehouse.exists(table):
        df = df.unionByName(
            warehouse.read(table).join(
                keys_to_replace, keys_to_replace.columns, "left_anti"
            )
        )
    return warehouse.replace(table, df)


def load_targets(warehouse: Warehouse, path: str) -> DataFrame:
    """Merge CSV files headed ``region,target_month,monthly_target`` into ``region_targets``, and return it.

    A record replaces the target with exactly its region and date, or else is added; other targets stay.
    A record with an empty or unreadable field goes to ``target_quarantine`` with its file and the reason.
    Loading a file twice changes nothing. Raises :class:`DeliveryError`, and changes nothing, if the
    files give one region different targets for one date.
    """
    rejection_reason = (
        F.when(F.col("malformed_text").isNotNull(), MALFORMED)
        .when(
            any_of([misfits(F.col(field.name), field) for field in _FIELDS]), BAD_TYPE
        )
        .when(any_of([F.isnull(field.name) for field in _FIELDS]), MISSING_REQUIRED)
    )
    raw_df = read_csv_as_text(warehouse.spark, path, [field.name for field in _FIELDS])
    records = materialize(raw_df.withColumn("reason", rejection_reason))
    typed_columns = [
        parse(F.col(field.name), field.data_type).alias(field.name) for field in _FIELDS
    ]
    targets = records.filter(F.isnull("reason")).select(*typed_columns).distinct()
    if conflict := targets.groupBy(*_KEY).count().filter(F.col("count") > 1).first():
        raise DeliveryError(
            f"region {conflict.region} has different targets for {conflict.target_month}"
        )
    _upsert_rows(
        warehouse,
        TARGET_QUARANTINE,
        records.filter(F.isnotnull("reason")),
        records.select("path").distinct(),
    )
    return _upsert_rows(warehouse, REGION_TARGETS, targets, targets.select(*_KEY))
