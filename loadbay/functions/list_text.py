"""Serialize and parse the product table's feature lists, stored as Python list literals: ``['a', "it's", None]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    translate,
    unhex,
    when,
)

# Characters that are always escaped. The backslash must be replaced first.
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}

_HEX = "[0-9a-fA-F]"
_ESCAPE = rf"""\\(?:[\\'"nrt]|x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}})"""
_SURROGATE_PAIR = rf"\\u[dD][89abAB]{_HEX}{{2}}\\u[dD][c-fC-F]{_HEX}{{2}}"

# Possessive quantifiers prevent Java's regex engine from recursing on long strings.
_ELEMENT = rf"""(?:None|u?'(?:[^'\\]++|{_ESCAPE})*+'|u?"(?:[^"\\]++|{_ESCAPE})*+")"""
_LIST = rf"\A\[(?:{_ELEMENT}(?:, {_ELEMENT})*+)?\]\z"


def render_list(strings: Column) -> Column:
    """Serialize an array of strings as a list literal. Return null for a null array."""
    body = array_join(transform(strings, _quote_element), ", ", "None")
    return concat(lit("["), body, lit("]"))


def _quote_element(text: Column) -> Column:
    escaped = text
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    single_quote = lit("'")
    double_quote = lit('"')
    return when(
        text.contains(single_quote) & ~text.contains(double_quote),
        concat(double_quote, escaped, double_quote),
    ).otherwise(
        concat(single_quote, replace(escaped, single_quote, lit("\\'")), single_quote)
    )


def is_list(text: Column) -> Column:
    """Check whether ``text`` is a valid list literal, allowing the legacy ``u'caf\\xe9'`` style."""
    return text.rlike(_LIST)


def extract_list_elements(text: Column) -> Column:
    """Extract the elements of a valid list literal without unquoting them."""
    return regexp_extract_all(text, lit(_ELEMENT), 0)


def unquote(element: Column) -> Column:
    """Unquote and unescape a list element. Return null for ``None``."""
    body = regexp_extract(element, r"(?s)\Au?.(.*).\z", 1)
    tokens = regexp_extract_all(body, lit(rf"[^\\]++|{_SURROGATE_PAIR}|{_ESCAPE}"), 0)
    return when(
        element.contains("\\"), array_join(transform(tokens, _unescape), "")
    ).when(element != "None", body)


def _unescape(token: Column) -> Column:
    # Pad each code point to eight hex digits and prepend a byte order mark, which the decoder strips.
    hex_digits = replace(substring(token, 3, 10), lit("\\u"), lit("0000"))
    padded = lpad(hex_digits, when(length(hex_digits) > 8, 16).otherwise(8), "0")
    decoded = when(~token.startswith("\\"), token).when(
        length(token) > 2, decode(unhex(concat(lit("0000feff"), padded)), "UTF-32")
    )
    return decoded.otherwise(translate(substring(token, 2, 1), "nrt", "\n\r\t"))
