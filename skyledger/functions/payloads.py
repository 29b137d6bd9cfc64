"""Strict JSON parsing with explicit schemas.

On its own, ``from_json`` accepts trailing content after the first value, and it reports a syntax error
in the same way as a type mismatch in one field. The jobs must distinguish the two: malformed JSON invalidates
the whole payload, while a type mismatch only nulls the affected field.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

# Sentinel keys placed before and after the wrapped payload. They are random so that a payload cannot spoof them.
_OPENING = secrets.token_hex(8)
_CLOSING = secrets.token_hex(8)


def _parse_wrapped_json(text: Column, sql_type: str) -> Column:
    """Parse ``text`` inside a JSON envelope, which forces the parser to consume the entire input."""
    envelope = F.concat(
        F.lit(f'{{"members":{{"{_OPENING}":'), text, F.lit(f',"{_CLOSING}":null}}}}')
    )
    return F.from_json(
        envelope, f"members map<string, {sql_type}>, flaw string", _STRICT_JSON_OPTIONS
    )


def parse_json_strict(text: ColumnOrName, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null unless it is exactly one valid JSON value of that type.

    Missing or mistyped struct fields become null, and the other fields are preserved. Only corrupt records are
    parsed a second time, as strings, to check for a syntax error.
    """
    text = as_column(text)

    def unwrap_value(parsed: Column) -> Column:
        is_well_formed = (
            parsed["flaw"].isNull()
            | _parse_wrapped_json(text, "string")["flaw"].isNull()
        )
        is_single_value = F.map_keys(parsed["members"]) == F.lit([_OPENING, _CLOSING])
        return F.when(is_single_value & is_well_formed, parsed["members"][_OPENING])

    return evaluate_once(_parse_wrapped_json(text, sql_type), unwrap_value)


def json_items(text: ColumnOrName) -> Column:
    """Split a JSON array into JSON strings. A single object yields one item; any other input yields null."""
    text = as_column(text)
    singleton = evaluate_once(
        parse_json_strict(text, "string"),
        lambda item: F.when(item.isNotNull(), F.array(item)),
    )
    return F.when(text.rlike(r"\A\s*\{"), singleton).otherwise(
        parse_json_strict(text, "array<string>")
    )


def parse_json_struct(text: ColumnOrName, sql_type: str) -> Column:
    """Parse text that is known to be valid JSON, such as an element of ``json_items``, into a struct."""
    return F.from_json(text, sql_type, _STRICT_JSON_OPTIONS)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this returns null for ``NaN``, ``Infinity`` and ``1d``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
