"""Parse a text that must be exactly one JSON document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: Column, kind: str) -> Column:
    """``text`` read as type ``kind``; null unless all of it is one JSON document of that kind.

    Text after the document, a second document or a stray bracket gives null too:
    the document is read as the only item of a list that another, empty list must
    follow. Of a repeated key the last value that fits its type counts. Lists are
    read item by item, so a document may be as long as a string can be.
    """
    wrapped = F.concat(F.lit('{"text": ['), text, F.lit('], "end": []}'))
    parsed = F.from_json(wrapped, f"map<string, array<{kind}>>", _STRICT)

    def only(lists: Column) -> Column:
        alone = (F.map_keys(lists) == F.array(F.lit("text"), F.lit("end"))) & (F.size(lists["text"]) == 1)
        return F.when(alone, F.get(lists["text"], F.lit(0)))

    # Passing the parsed value through a lambda keeps it from being parsed once per use.
    return F.get(F.transform(F.array(parsed), only), F.lit(0))
