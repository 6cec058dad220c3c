"""JSON encoding and decoding of topic payloads.

Encoding follows the topics' wire format: timestamps as ISO-8601 UTC text
in milliseconds with a `Z` suffix, and fields whose value is null left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire format of instants inside JSON values (UTC renders `Z`).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

_ENCODE_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}

# Name of the field that marks the end of a parsed text.
_END = "end of text"

_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse of text that is exactly one JSON object, against a declared schema.

    Anything else (null, trailing text, two joined objects, single quotes)
    gives null; a field of the wrong type is null and the others stay. The
    parser by itself stops after the first value and ignores what follows, so
    the text is parsed as the first of two array members. The second holds a
    hash of the text: a text that closes the array itself cannot bring it.
    """
    member = T.StructType([*schema.fields, T.StructField(_END, T.LongType())])
    end = F.xxhash64(text)
    members = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), end, F.lit("}]")), T.ArrayType(member), _DECODE_OPTIONS)
    whole = F.filter(F.array(members), lambda m: (F.size(m) == 2) & m[0].isNotNull() & (m[1][_END] == end))
    return F.get(F.transform(whole, lambda m: F.struct(*(m[0][f].alias(f) for f in schema.names))), F.lit(0))


def encode_object(fields: list[str]) -> Column:
    """The named columns, in order, as one JSON object."""
    return F.to_json(F.struct(*fields), _ENCODE_OPTIONS)
