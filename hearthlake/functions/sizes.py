"""In-memory row size estimation. Parquet file size can underestimate memory usage by up to 100x."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A fixed-width value takes one slot. Strings, arrays and structs take a second slot for padding or a header.
_SLOT_BYTES = 8


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of a row with this schema in a hash table. Map types are not supported."""
    return F.expr(_struct_bytes_sql("", schema))


def _struct_bytes_sql(prefix: str, schema: StructType) -> str:
    field_sizes = (
        _value_bytes_sql(f"{prefix}`{field.name}`", field.dataType) for field in schema
    )
    return " + ".join([f"{2 * _SLOT_BYTES}L", *field_sizes])


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StructType():
            return _struct_bytes_sql(f"{expr}.", data_type)
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case ArrayType(
            elementType=StructType()
            | StringType()
            | BinaryType()
            | ArrayType() as element_type
        ):
            size_sql = f"aggregate({expr}, 0L, (total, element) -> total + {_value_bytes_sql('element', element_type)})"
        case ArrayType():
            size_sql = f"{_SLOT_BYTES}L * array_size({expr})"
        case _:
            return f"{_SLOT_BYTES}"
    return f"{2 * _SLOT_BYTES} + coalesce({size_sql}, 0)"
