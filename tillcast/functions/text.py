"""Strict CSV and JSON parsing, for cases where Spark's parsers alone would accept malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_csv,
    from_json,
    get,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tillcast.schemas import BOOLEAN, STRING, struct_of

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def has_csv_fields(line: Column, num_fields: int) -> Column:
    """Check that a line has exactly ``num_fields`` comma-separated fields and balanced quotes."""
    return line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z")


def parse_csv_line(line: Column, schema: StructType) -> Column:
    """Parse a CSV line without trimming. Embedded quotes are escaped by doubling, and empty fields become null."""
    return from_csv(line, schema.simpleString(), {"escape": '"'})


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text``, returning null unless it is exactly one complete JSON object.

    ``from_json`` stops after the first value. Wrapping the text in an envelope that ends in a sentinel field forces
    it to read the entire input, so trailing content is detected in the same pass.
    """
    envelope_schema = struct_of(values=ArrayType(schema), closed=BOOLEAN, damage=STRING)
    wrapped = concat(lit('{"values":['), text, lit('],"closed":true}'))
    parsed = from_json(
        wrapped,
        envelope_schema,
        {"columnNameOfCorruptRecord": "damage", "allowSingleQuotes": "false"},
    )

    def extract_single_value(envelope: Column) -> Column:
        is_valid = (
            envelope["damage"].isNull()
            & envelope["closed"]
            & (array_size(envelope["values"]) == 1)
        )
        return when(is_valid, get(envelope["values"], 0))

    return get(transform(array(parsed), extract_single_value), 0)
