"""Reading CSV exports with strict types, without altering or losing a record.

Every field is read as text first.  A record whose values all fit the declared types exactly is loaded; any other
one, a fraction in a whole-number column or a record with a field too many for instance, is set
aside with its original text and the names of the columns at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType, StructField, StructType, TimestampNTZType

from mercato.sources.schemas import RAW_SCHEMAS

RECORD, MISFITS = "_record", "_misfits"
#: No field reads like this, so only empty fields without quotes become NULL; "" stays an empty text.
_NULL = "\u0000null\u0000"


def _pattern(target: DataType) -> str:
    """How a value of this type is written.  Surplus decimals may only be zeros."""
    if isinstance(target, IntegralType):
        return r"^[+-]?[0-9]+\z"
    if isinstance(target, DecimalType):
        return rf"^[+-]?[0-9]+(\.[0-9]{{0,{target.scale}}}0*)?\z"
    if isinstance(target, TimestampNTZType):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
    raise TypeError(f"no exact text form for {target.simpleString()}")


def exact_value(text: Column, target: DataType) -> Column:
    """The text as a value of the type if it fits exactly, else NULL."""
    if isinstance(target, StringType):
        return text
    return F.when(text.rlike(_pattern(target)), text.try_cast(target))


def read_export(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The records of a table's CSV files that fit its declared schema, typed, and all others as text.

    ``path`` is a file or a folder of files, each with a header that names the columns in declared order.  Fields in
    double quotes may hold commas, line breaks and doubled quotes; an empty field is NULL without quotes and
    an empty text with them.  Rejected records keep the text of every field, ``_misfits`` (columns whose value
    doesn't fit) and, if the record had too few or too many fields, ``_record`` (its whole text).
    Files with line breaks in fields cannot be split, so each file is one task: export large tables as many files.
    """
    schema = RAW_SCHEMAS[table]
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(RECORD, StringType())])
    lines = (
        spark.read.schema(as_text)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", _NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RECORD)
        .csv(path)
    )
    wrong = [
        F.when(F.col(f.name).isNotNull() & exact_value(F.col(f.name), f.dataType).isNull(), F.lit(f.name))
        for f in schema.fields
        if not isinstance(f.dataType, StringType)
    ]
    misfits = F.array_compact(F.array(*wrong)) if wrong else F.array().cast("array<string>")
    lines = lines.withColumn(MISFITS, misfits)
    fits = F.col(RECORD).isNull() & (F.size(MISFITS) == 0)
    return lines.where(fits).select(*[exact_value(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]), lines.where(~fits)
