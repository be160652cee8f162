"""Typed fields of JSON objects, one object per text value."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType, VariantType

_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
_ROWS, _END = "parsed json", "end of value"


def with_json_fields(lines: DataFrame, value: str, schema: StructType, as_json: tuple[str, ...] = ()) -> DataFrame:
    """``lines`` with the fields of ``schema`` read from the JSON object in column ``value``.

    A value that is anything but one JSON object, also one with text behind it, gives nulls. A field whose JSON
    value does not fit its type is null: a number is no string and a quoted number is no number. Fields in
    ``as_json`` keep the JSON text of any value. Columns of ``lines`` with a field's name are replaced.
    """
    def read_as(field: StructField) -> StructField:
        strict = isinstance(field.dataType, StringType) and field.name not in as_json
        return StructField(field.name, VariantType() if strict else field.dataType)

    # A second object behind the value shows that the parser came to its end.
    read = ArrayType(StructType([*map(read_as, schema), StructField(_END, BooleanType())]))
    listed = F.concat(F.lit("["), F.col(value), F.lit(f',{{"{_END}":true}}]'))
    first, last = F.get(_ROWS, F.lit(0)), F.get(_ROWS, F.lit(1))
    whole = (F.size(_ROWS) == 2) & last[_END]

    def typed(field: StructField):
        found = first[field.name]
        if isinstance(read_as(field).dataType, VariantType):
            return F.when(whole & (F.schema_of_variant(found) == "STRING"), found.cast("string"))
        return F.when(whole, found)

    return (lines.withColumn(_ROWS, F.from_json(listed, read, _OPTIONS))
            .withColumns({f.name: typed(f) for f in schema}).drop(_ROWS))
