"""Column expressions over parsed (variant) JSON values.

Documents are parsed once with ``try_parse_json``; every later step reads the
variant.  JSON values are turned into text the way a JSON reader prints them:
strings unchanged, integers as digits, fractional numbers in shortest decimal
form with at least one fractional digit (``1.50`` -> ``1.5``, ``1.00`` -> ``1.0``),
JSON null as SQL NULL, objects and arrays as compact JSON.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_text(v: Column) -> Column:
    """Text of one variant value, NULL for SQL NULL and JSON null."""
    kind = F.schema_of_variant(v)
    as_text = v.cast("string")
    fractional = kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
    # integers too long for a bigint are read as decimals, too: they keep their digits
    long_integer = F.length(F.replace(as_text, F.lit("-"), F.lit(""))) >= 19
    needs_point = fractional & ~long_integer & ~as_text.contains(".") & ~F.upper(as_text).contains("E")
    return (
        F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(needs_point, F.concat(as_text, F.lit(".0")))
        .otherwise(as_text)
    )


def variant_int(v: Column) -> Column:
    """The value as an int when it is a JSON integer that fits, else NULL."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


#: numbers that a variant would not give back as they were written: whole ones of 39 digits and more, and those with a
#: decimal point behind 18 digits or more, or within 39
LONG_NUMBER = r"[0-9]{18}\.|[.0-9]{39}"


#: kinds in a variant's schema that a number with a fraction, or with more digits than a bigint has, may stand behind
FRACTIONS = "DECIMAL|DOUBLE|FLOAT|VARIANT"


def _quote_long_numbers(body: Column) -> Column:
    """The JSON text with every long number as a string, without trailing zeros behind a first decimal digit.

    The pattern runs from one long number to the next over whole strings and shorter numbers, so text inside strings stays,
    and numbers that JSON does not allow stay as they are.
    """
    end = r"(?![-+.\w]|\s*:)"
    whole = r"-?(?:0|[1-9][0-9]*+)"
    long = rf"(?=-?(?:[0-9]{{18,}}\.|[.0-9]{{39}}))(?:({whole}\.[0-9]+?)0*|({whole})){end}"
    other = r'[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    up_to_it = rf"(?s)\G((?:{other}|(?!{long})[-0-9][-+.\w]*+)*+){long}"
    # the groups of the look-ahead count as the second and third
    return F.regexp_replace(body, up_to_it, '$1"$4$5"')


#: stands behind a body to show where it ended; no document holds it
END_MARK = "\u241e end of body \u241e"


def parse_object(body: Column) -> Column:
    """Variant of a body that is exactly one JSON object without repeated keys, else NULL.

    Only a body whose schema shows fractions, or that does not parse, is searched for long numbers: the search takes longer
    than the parse.
    """

    def with_long_numbers(doc: Column) -> Column:
        fractions = F.coalesce(F.schema_of_variant(doc).rlike(FRACTIONS), F.lit(True))
        return F.when(fractions & body.rlike(LONG_NUMBER), _only_object(_quote_long_numbers(body))).otherwise(doc)

    return _computed_once(_only_object(body), with_long_numbers)


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it names several times; a plain expression would be computed again for each branch."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _only_object(body: Column) -> Column:
    """``try_parse_json`` of a body that holds one object and nothing else.

    ``try_parse_json`` rejects broken JSON and repeated keys but stops after the first value.  The body is
    therefore read as the first of two array elements, so that any text after the object breaks the array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))

    def first_if_object(pair: Column) -> Column:
        first = F.try_variant_get(pair, "$[0]", "variant")
        whole = F.schema_of_variant(first).startswith("OBJECT") & (F.try_variant_get(pair, "$[1]", "string") == END_MARK)
        return F.when(whole, first)

    return _computed_once(pair, first_if_object)


def object_parses_ignoring_repeats(body: Column) -> Column:
    """True when the text is one well-formed JSON object, even if some object repeats a key."""
    trimmed = F.regexp_replace(body, r"(?U)^\s+|\s+$", "")
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(body, "broken string", strict)
    return parsed.isNotNull() & parsed["broken"].isNull() & trimmed.startswith("{") & trimmed.endswith("}")
