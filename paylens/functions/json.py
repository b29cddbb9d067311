"""JSON document fields as column expressions.

A document is parsed once into a struct of the wanted fields. It counts as
valid only when the whole text is one JSON value: a cut-off document, text
after the end, single quotes and ``NaN`` make it invalid. A repeated key is
valid and its last value counts. A field read as text gives a JSON string
verbatim (blanks kept) and a JSON number as its digits; a missing key and JSON
``null`` both give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_FRACTION_TEXT = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "endOfDocument"

TICKET_FIELDS = "orderID string, clientID string, appealDeclineReasonID string"
PAYOUT_FIELDS = "payerInfo struct<userID: string>"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse(document: Column | str, fields: str) -> Column:
    """``fields`` of a JSON object as a struct; NULL unless the text is one whole object.

    The parser ignores what follows a finished value, so the document is read
    as the first item of a list that must go on with an end mark.
    """
    listed = F.concat(F.lit("["), _column(document), F.lit(f',{{"{_END}":true}}]'))
    items = F.from_json(listed, f"array<struct<{fields}, {_END}: boolean>>", _STRICT)
    # Named once, so that a filter on a field parses the text once.
    whole = F.filter(F.array(items), lambda found: (F.size(found) == 2) & F.get(found, F.lit(1))[_END])
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_json(document: Column | str) -> Column:
    """True when the text is one whole JSON value of any kind; false for NULL."""
    listed = F.concat(F.lit("["), _column(document), F.lit(f',"{_END}"]'))
    items = F.from_json(listed, "array<string>", _STRICT)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == _END), F.lit(False))


def exact_number(document: Column | str, key: str, text: Column) -> Column:
    """``text`` of field ``key`` with the digits of a fraction as the document writes them.

    The parser shortens ``3.50`` to ``3.5``; such texts are looked up again.
    """
    written = F.regexp_extract(_column(document), rf'(?s).*"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)

    def exact(parsed: Column) -> Column:
        same = written.try_cast("double") == parsed.try_cast("double")
        return F.when(parsed.rlike(_FRACTION_TEXT) & same, written).otherwise(parsed)

    return F.get(F.transform(F.array(text), exact), F.lit(0))


def integer_text(text: Column) -> Column:
    """Text read as a base-10 64-bit integer, surrounding blanks ignored.

    NULL when the text is NULL, not an integer or outside the 64-bit range.
    The result does not depend on the session's ANSI setting.
    """
    digits = F.regexp_extract(text, _INTEGER_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def payout_payer(parsed_extra: Column, extra: Column | str) -> Column:
    """Payer id of a pay-out: ``payerInfo.userID`` of its parsed ``extra`` document."""
    return exact_number(extra, "userID", parsed_extra["payerInfo"]["userID"])


def payer_from_extra(extra: Column | str) -> Column:
    """Payer id of a pay-out, from its ``extra`` document."""
    return payout_payer(parse(extra, PAYOUT_FIELDS), extra)


def ticket_order_id(parsed_info: Column) -> Column:
    """Order id a ticket names, or NULL when the ticket names no usable order.

    ``orderID`` is read as text (a number as its digits) and then as a 64-bit
    integer; a missing key, JSON ``null``, a non-integer and 0 give NULL.
    """
    return F.nullif(integer_text(parsed_info["orderID"]), F.lit(0))
