"""Parsers for nested values serialized as either JSON or Python literals.

Spark's JSON parser already accepts single quotes, so a typical Python literal only needs its
keywords and a few escapes normalized, without altering quoted strings such as ``'True Blue Tee'``.
Less common syntax, such as ``u'text'``, ``.5``, tuples or duplicate keys, falls back to Python.
"""

from __future__ import annotations

import ast
import json
import math
import sys
import warnings
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickvalue.functions.expressions import quoted, text_literal

# Pickle the Python fallback parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEYWORDS = {"True": "true", "False": "false", "None": "null"}

# Unquoted Python tokens and their JSON equivalents. The comma entry removes trailing commas.
_TOKEN_REPLACEMENTS = {**_KEYWORDS, ",": ""}
_BARE_TOKEN = r"True|False|None|true|false|null|(?<![\[{]),(?=\s*[\]}])"
_QUOTED_TEXT = r"'(?:[^'\\]++|\\.)*+'" + r'|"(?:[^"\\]++|\\.)*+"'
_ESCAPE_OR_PLAIN = r"(?s)\\(?:U\p{XDigit}{8}|x\p{XDigit}{2}|[0-7]{1,3}|.?)|[^\\]+"

# Floats have a decimal point or exponent. The sentinel is a Unicode noncharacter, unused in text.
_FLOAT_LITERAL = r"(?<=[:,(\[\s])-?(?:\d++\.\d*+|\.\d++|\d++(?=[eE]))(?:[eE][-+]?\d++)?(?=\s*[,)\]}])"
_NUMBER_SENTINEL = "\ufdd0"

_STARTS_WITH_SINGLE_QUOTE = r"\A[\[{\s]*+'"
_JSON_ONLY_TOKENS = ("true", "false", "null", "\\/")

# Spark's parsers ignore trailing text after the first value. Parsing inside an envelope detects it.
_ENVELOPE_SCHEMA = "struct<content array<variant>, closed boolean>"
_STRICT_PARSER = f"try_cast(try_parse_json(%s) AS {_ENVELOPE_SCHEMA})"
_FAST_PARSER = (
    f"from_json(%s, '{_ENVELOPE_SCHEMA}', map('allowNonNumericNumbers', 'false'))"
)
_LENIENT_PARSER = f"""from_json(%s, '{_ENVELOPE_SCHEMA}',
    map('allowNonNumericNumbers', 'false', 'allowUnquotedControlChars', 'true'))"""


def parse_nested(column: str) -> Column:
    """Parse a string column as a variant; return null unless the JVM can parse the whole string.

    JSON and typical ``repr`` output are parsed in a single pass. Only strings that fail this fast
    path go through the slower, quote-aware normalization.
    """
    text_sql = quoted(column)
    has_json_only_token = " OR ".join(
        f"contains({text_sql}, {text_literal(token)})" for token in _JSON_ONLY_TOKENS
    )
    return F.expr(f"""coalesce(
            CASE WHEN NOT {text_sql} RLIKE {text_literal(_STARTS_WITH_SINGLE_QUOTE)}
                     THEN {_parse_full_text(text_sql, _STRICT_PARSER)}
                 WHEN NOT ({has_json_only_token})
                     THEN {_parse_full_text(_normalize_fast(text_sql), _FAST_PARSER)}
            END,
            {_parse_full_text(_normalize_escapes(_normalize_syntax(text_sql)), _LENIENT_PARSER)}
        )""")


def may_be_python_literal(column: str) -> str:
    """Return a SQL predicate that is false only if Python cannot parse a dict or list either.

    It rejects empty values, error messages and nearly all truncated values.
    """
    text_sql = quoted(column)
    return rf"({text_sql} RLIKE r'(?U)[\]}})]\s*+(?:#|\z)' AND {text_sql} RLIKE r'(?U)\A\s*+[\[{{(#\\]')"


def quote_floats(column: str) -> str:
    """Return SQL that rewrites floats as sentinel-prefixed strings, so ``2.50`` stays ``2.50``."""
    text_sql = quoted(column)
    replacement = text_literal(f'$1"{_NUMBER_SENTINEL}$2"')
    rewritten = f"regexp_replace({text_sql}, {text_literal(_pattern_until_token(_FLOAT_LITERAL))}, {replacement})"
    return (
        f"if({text_sql} RLIKE {text_literal(_FLOAT_LITERAL)}, {rewritten}, {text_sql})"
    )


def unquote_floats(text_sql: str) -> str:
    """Return SQL that reverses ``quote_floats`` in a decoded value or a JSON-encoded list."""
    pattern = text_literal(f'"{_NUMBER_SENTINEL}([^"]*)"|\\A{_NUMBER_SENTINEL}')
    has_sentinel = f"contains({text_sql}, {text_literal(_NUMBER_SENTINEL)})"
    return (
        f"if({has_sentinel}, regexp_replace({text_sql}, {pattern}, '$1'), {text_sql})"
    )


def _pattern_until_token(token: str) -> str:
    """Build a regex that captures the text before the next unquoted ``token``, then the token."""
    return rf"""(?s)\G((?:{_QUOTED_TEXT}|(?!{token})[^'"])*+)({token})"""


def parse_with_python_fallback(column: str, parsed_col: str) -> Column:
    """Fill nulls in ``parsed_col``, the output of ``parse_nested``, using a Python parser.

    Only strings that are still unparsed are sent to the UDF. They must contain a dict or a list.
    """
    unparsed = F.when(F.col(parsed_col).isNull(), F.col(column))
    return F.coalesce(
        parsed_col, F.try_parse_json(F.arrow_udf(_respell_all, "string")(unparsed))
    )


def _respell_all(texts: pa.Array) -> pa.Array:
    json_strings = [
        _literal_to_json(text)
        for text in texts.drop_null().cast(pa.binary()).to_pylist()
    ]
    return pc.replace_with_mask(
        texts, texts.is_valid(), pa.array(json_strings, texts.type)
    )


def _literal_to_json(text: bytes) -> str | None:
    for parse in (json.loads, ast.literal_eval):
        try:
            with warnings.catch_warnings(action="ignore"):
                value = parse(text.decode().strip())
            return (
                json.dumps(_to_json_compatible(value))
                if isinstance(value, dict | list)
                else None
            )
        except (
            ValueError,
            SyntaxError,
            TypeError,
            OverflowError,
            MemoryError,
            RecursionError,
        ):
            continue
    return None


def _to_json_compatible(value: Any) -> Any:
    """Convert to the closest JSON type: keys and bytes to strings, tuples and sets to lists."""
    match value:
        case dict():
            return {str(key): _to_json_compatible(item) for key, item in value.items()}
        case list() | tuple():
            return [_to_json_compatible(item) for item in value]
        case set():
            return _to_json_compatible(sorted(value, key=repr))
        case bytes():
            return value.decode(errors="replace")
        case float():
            return value if math.isfinite(value) else None
        case str() | int() | None:
            return value
    return str(value)


def _replace_all(text_sql: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text_sql = f"replace({text_sql}, {text_literal(old)}, {text_literal(new)})"
    return text_sql


def _parse_full_text(text_sql: str, parser_template: str) -> str:
    envelope = (
        parser_template
        % f"""concat('{{"content": [', {text_sql}, '], "closed": true}}')"""
    )
    return f"get(filter(array({envelope}), e -> e.closed AND size(e.content) = 1), 0).content[0]"


def _normalize_fast(text_sql: str) -> str:
    """Normalize keywords that follow a key, and two-digit hex escapes, by plain string replacement.

    Each keyword is prefixed with a newline, which is whitespace between values but invalid inside
    quotes. A false match therefore fails to parse instead of corrupting a string value.
    """
    keyword_replacements = {
        f"': {py_token}": f"':\n{json_token}"
        for py_token, json_token in _KEYWORDS.items()
    }
    return _replace_all(
        text_sql, {**keyword_replacements, "\\\\": "\\u005c", "\\x": "\\u00"}
    )


def _normalize_syntax(text_sql: str) -> str:
    """Prefix unquoted tokens with a marker, then replace them with their JSON equivalents.

    JSON keywords keep their marker and so fail to parse: a string that mixes Python and JSON
    syntax is valid in neither.
    """
    marker = "\0"
    pattern = text_literal(_pattern_until_token(_BARE_TOKEN))
    replacement = text_literal(f"$1{marker}$2")
    marked_sql = f"regexp_replace({text_sql}, {pattern}, {replacement})"
    return _replace_all(
        marked_sql,
        {
            marker + py_token: json_token
            for py_token, json_token in _TOKEN_REPLACEMENTS.items()
        },
    )


def _normalize_escapes(text_sql: str) -> str:
    """Convert Python-only escapes to UTF-16 escapes, keeping unrecognized ones as literal text."""
    segments_sql = rf"""transform(
        regexp_extract_all({text_sql}, {text_literal(_ESCAPE_OR_PLAIN)}, 0),
        piece -> named_struct('piece', piece, 'code', CAST(CASE
            WHEN piece RLIKE r'\A\\[Ux].' THEN conv(substr(piece, 3), 16, 10)
            WHEN piece RLIKE r'\A\\[0-7]' THEN conv(substr(piece, 2), 8, 10)
            WHEN piece = r'\a' THEN '7'
            WHEN piece = r'\v' THEN '11'
        END AS bigint)))"""
    return rf"""array_join(transform({segments_sql}, p -> CASE
        WHEN p.code > 65535 THEN format_string(
            r'\u%04x\u%04x', 55296 + (p.code - 65536) DIV 1024, 56320 + p.code % 1024)
        WHEN p.code >= 0 THEN format_string(r'\u%04x', p.code)
        WHEN p.piece RLIKE r'\A\\[^\\\x22\x27bfnrtuxUN]' THEN concat('\\', p.piece)
        ELSE p.piece
    END), '')"""
