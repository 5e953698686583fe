"""Quoting and unquoting of CSV, JSON, Python and SQL string literals.

Nearly all strings need no escaping and take a fast path. The rest are tokenized into runs of
plain characters and individual special characters, then transformed token by token.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escape sequences for each format: character -> escape sequence.
_JSON_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}
_PYTHON_ESCAPES = {"\\": r"\\", "\n": r"\n", "\r": r"\r", "\t": r"\t"}
_SQL_ESCAPES = {
    "\0": r"\0",
    "\b": r"\b",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\x1a": r"\Z",
}

_JSON_SPECIAL = r'[\P{Print}"\\]'
_PYTHON_SPECIAL = r"(?! )[\\\p{C}\p{Z}]"
_WORD_OR_CHARACTER = r"\w+|."

# Possessive quantifiers keep Java's regex engine from recursing once per character.
SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'


def csv_cell(text: Column) -> Column:
    """Format a CSV field, quoting it only if it contains a comma, double quote or line break."""
    quoted = _add_quotes(F.replace(text, F.lit('"'), F.lit('""')), '"')
    # Four byte-level searches are faster than decoding the string for a single regex match.
    needs_quotes = reduce(or_, map(text.contains, ',"\r\n'))
    return F.when(needs_quotes, quoted).otherwise(text)


def json_string(text: Column) -> Column:
    """Encode `text` as a JSON string in printable ASCII, preserving nulls."""

    def escape(token: Column) -> Column:
        unicode_escapes = F.regexp_replace(_hex(token, "UTF-16BE"), "....", r"\\u$0")
        escaped = F.coalesce(_lookup(_JSON_ESCAPES, token), unicode_escapes)
        return F.when(token.rlike(_JSON_SPECIAL), escaped).otherwise(token)

    body = _replace_matches(text, text.rlike(_JSON_SPECIAL), _WORD_OR_CHARACTER, escape)
    return _add_quotes(body, '"')


def python_string(text: Column) -> Column:
    """Format `text` to match Python's `repr`, preserving nulls."""

    def escape(token: Column) -> Column:
        digits = _hex(token, "UTF-32")
        hex_escape = (
            F.when(
                digits.startswith("000000"), F.concat(F.lit(r"\x"), digits.substr(7, 2))
            )
            .when(
                digits.startswith("0000"), F.concat(F.lit(r"\u"), digits.substr(5, 4))
            )
            .otherwise(F.concat(F.lit(r"\U"), digits))
        )
        escaped = F.coalesce(_lookup(_PYTHON_ESCAPES, token), hex_escape)
        return F.when(token.rlike(_PYTHON_SPECIAL), escaped).otherwise(token)

    body = _replace_matches(
        text, text.rlike(_PYTHON_SPECIAL), _WORD_OR_CHARACTER, escape
    )
    use_double_quotes = text.contains("'") & ~text.contains('"')
    body = F.replace(body, F.lit("'"), F.when(use_double_quotes, "'").otherwise(r"\'"))
    return _add_quotes(body, F.when(use_double_quotes, '"').otherwise("'"))


def parse_python_literal(literal: Column) -> Column:
    """Parse a Python literal as a string: unquote strings, keep numbers and map None to null."""
    unescape_map = {escaped: char for char, escaped in _PYTHON_ESCAPES.items()}

    def unescape(token: Column) -> Column:
        # Prepend a byte order mark so that an escaped U+FEFF is not consumed as one.
        digits = F.concat(F.lit("0000feff"), F.lpad(token.substr(3, 8), 8, "0"))
        return (
            F.when(~token.startswith("\\"), token)
            .when(F.length(token) > 2, F.decode(F.unhex(digits), "UTF-32"))
            .otherwise(F.coalesce(_lookup(unescape_map, token), token.substr(2, 1)))
        )

    pattern = r"[^\\]+|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|.)"
    content = _replace_matches(
        _strip_quotes(literal), literal.contains("\\"), pattern, unescape
    )
    return F.when(literal.substr(1, 1).isin("'", '"'), content).when(
        literal != "None", literal
    )


def sql_value(literal: Column) -> Column:
    """Parse a SQL dump literal as a string, returning null for an unquoted NULL."""
    unescape_map = {escaped: char for char, escaped in _SQL_ESCAPES.items()}

    def unescape(token: Column) -> Column:
        char = F.coalesce(_lookup(unescape_map, token), token.substr(2, 1))
        return F.when(token.startswith("\\"), char).otherwise(token)

    content = _replace_matches(
        _strip_quotes(literal), literal.contains("\\"), r"[^\\]+|\\.", unescape
    )
    return F.when(literal.startswith("'"), content).when(literal != "NULL", literal)


def _replace_matches(
    text: Column,
    condition: Column,
    pattern: str,
    replace_fn: Callable[[Column], Column],
) -> Column:
    """Where `condition` holds, tokenize by `pattern`, apply `replace_fn` and rejoin the tokens."""
    tokens = F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), 0)
    return F.when(
        condition, F.array_join(F.transform(tokens, replace_fn), "")
    ).otherwise(text)


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_column = F.create_map(
        *(F.lit(text) for entry in mapping.items() for text in entry)
    )
    return F.try_element_at(map_column, key)


def _hex(text: Column, encoding: str) -> Column:
    return F.lower(F.hex(F.encode(text, encoding)))


def _add_quotes(text: Column, quote: Column | str) -> Column:
    return F.concat(F.lit(quote), text, F.lit(quote))


def _strip_quotes(text: Column) -> Column:
    return text.substr(F.lit(2), F.length(text) - 2)
