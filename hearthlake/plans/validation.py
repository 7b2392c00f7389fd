"""Data quality checks that quarantine log records whose values would mislead analysts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.functions.times import search_time
from hearthlake.operators.cleaning import is_sale_or_rent
from hearthlake.schema import BOUNDS, TABLE_SCHEMAS
from hearthlake.scratch import output_folder
from hearthlake.sinks.dataset import Dataset
from hearthlake.sources import tables

_VALIDATED_SCHEMA = (
    f"{TABLE_SCHEMAS['search_log']}, broken_rules array<string>, verdict string"
)


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a record violates it."""
    return {
        "bad_date": search_time().isNull(),
        **{
            f"{prefix}_inverted": F.expr(f"{prefix}low > {prefix}high")
            for prefix in ("price", "livingarea", "rooms")
        },
        "negative_bound": F.least(*BOUNDS) < 0,
        "unknown_listingtype": ~is_sale_or_rent().eqNullSafe(True),
        "no_area": F.array_max("areaids").isNull(),
    }


def validate(records: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``verdict`` (passed or quarantined) columns to each record."""
    broken_rules = F.array_compact(
        F.array(
            *(
                F.when(condition, name)
                for name, condition in get_validation_rules().items()
            )
        )
    )
    verdict = F.expr("if(array_size(broken_rules) = 0, 'passed', 'quarantined')")
    return records.withColumn("broken_rules", broken_rules).withColumn(
        "verdict", verdict
    )


def validate_search_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and validate records, writing them to ``records/verdict=passed`` or ``records/verdict=quarantined``.

    Return one row per quarantined record and violated ``rule``.
    """
    validated = Dataset(
        output_folder(spark, output, "validation") / "records",
        _VALIDATED_SCHEMA,
        "verdict",
    )
    validated.save(validate(tables.search_log(spark, folder).distinct()), "overwrite")
    return validated.read(["quarantined"]).selectExpr(
        "record_id", "explode(broken_rules) AS rule"
    )
