"""Parallel table reads from any database with a JDBC driver on Spark's classpath."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from hearthlake.errors import SourceError


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    n_tasks: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a table range-partitioned on ``partition_column``, or as one partition if that is not an integer column.

    ``options`` are passed to Spark's JDBC source. Each task opens a connection, so ``n_tasks`` limits database load.
    """
    try:
        unpartitioned_df = spark.read.jdbc(url, table, properties=options)
    except (Py4JJavaError, PySparkException) as error:
        # Omit the URL from the message because it may contain a password.
        raise SourceError(f"cannot open table {table} over JDBC") from error
    column = next(
        (
            field
            for field in unpartitioned_df.schema
            if field.name.lower() == partition_column.lower()
        ),
        None,
    )
    if column is None or not isinstance(column.dataType, IntegralType):
        return unpartitioned_df

    # Push min/max down to the database; Spark would fetch the whole column to compute the bounds.
    quote = (
        getattr(spark.sparkContext._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        .get(url)
        .quoteIdentifier
    )
    bounds_query = f"(SELECT min({quote(column.name)}) AS lowest, max({quote(column.name)}) AS highest FROM {table}) ends"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=options
    ).first()
    if lower_bound is None:
        return unpartitioned_df
    n_tasks = n_tasks or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(
        url,
        table,
        column.name,
        int(lower_bound),
        int(upper_bound),
        n_tasks,
        properties=options,
    )
