"""Read the geography table from JDBC, SQLite or Parquet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from hearthlake.errors import DataError, SourceError
from hearthlake.files import Location
from hearthlake.functions.ids import parse_id
from hearthlake.operators.places import MAX_ERROR_EXAMPLES
from hearthlake.scratch import store
from hearthlake.sources.jdbc import read_jdbc_table
from hearthlake.sources.sqlite import is_sqlite_file, read_sqlite_table

_ID_COLUMNS = ("geographyid", "parentid")


def read_geography(
    spark: SparkSession, source: str, table: str = "geography", **jdbc_options: str
) -> DataFrame:
    """Read ``geographyid``, ``parentid``, ``name`` and ``kind`` from a JDBC URL, a SQLite file or Parquet.

    IDs of any type must hold 64-bit integers or null; other values raise and are never rounded. ``kind`` is null if
    the source lacks it. Database sources are materialized once in the shared folder, so downstream joins all see the
    same snapshot. ``jdbc_options``, such as ``driver`` or ``user``, are passed to Spark's JDBC source.
    """
    if source.startswith("jdbc:"):
        return _cast_to_schema(
            read_jdbc_table(spark, source, table, "geographyid", **jdbc_options),
            read_once=True,
        )
    if is_sqlite_file(Location(spark, source)):
        return _cast_to_schema(
            read_sqlite_table(spark, source, table, unchecked=_ID_COLUMNS),
            read_once=True,
        )
    if not Location(spark, source).exists():
        raise SourceError(f"there is no geography at {source}")
    return _cast_to_schema(spark.read.parquet(source))


def _cast_to_schema(table: DataFrame, read_once: bool = False) -> DataFrame:
    types = {field.name.lower(): field.dataType for field in table.schema}
    missing_columns = [
        column for column in (*_ID_COLUMNS, "name") if column not in types
    ]
    if missing_columns:
        raise SourceError(
            f"the geography lacks the columns {', '.join(missing_columns)}"
        )
    table = table.selectExpr(
        *_ID_COLUMNS,
        "string(name) AS name",
        f"string({'kind' if 'kind' in types else 'NULL'}) AS kind",
    )
    if read_once:
        table = store(table).rows
    id_exprs = {
        column: _cast_to_exact_integer(column, types[column]) for column in _ID_COLUMNS
    }
    if not all(isinstance(types[column], IntegralType) for column in _ID_COLUMNS):
        invalid_id = F.coalesce(
            *(
                F.when(expr.isNull(), F.col(column).cast("string"))
                for column, expr in id_exprs.items()
            )
        )
        if (
            examples := table.select(invalid_id.alias("id"))
            .dropna()
            .take(MAX_ERROR_EXAMPLES)
        ):
            examples_text = ", ".join(repr(raw_id) for (raw_id,) in examples)
            raise DataError(
                f"geography has ids that are no whole 64-bit numbers, such as {examples_text}"
            )
    return table.select(
        *(expr.alias(column) for column, expr in id_exprs.items()), "name", "kind"
    )


def _cast_to_exact_integer(column: str, source_type: DataType) -> Column:
    if not isinstance(source_type, NumericType):
        return parse_id(F.col(column).cast("string"))
    bigint_col = F.col(column).try_cast("bigint")
    return (
        bigint_col
        if isinstance(source_type, IntegralType)
        else F.when(bigint_col == F.col(column), bigint_col)
    )
