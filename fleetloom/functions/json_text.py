"""Strict, lossless reading of JSON text with built-in functions.

``from_json`` is too lenient for a feed whose broken payloads must be isolated:

* It stops after the first value and ignores whatever follows. So the text is parsed as the first
  item of a pair whose second item is a checksum of the text. The checksum comes back in second
  place only if the text was exactly one value.
* It reads on after some errors. So a result counts only if no corrupt record is reported.
* It respells values that are read as strings: ``1.50`` becomes ``1.5``, and ``"7"`` can no
  longer be told from ``7``. Where the spelling matters, it is cut from the text itself, by
  counting brackets over its tokens.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from fleetloom.schemas import to_ddl

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_CHECKSUM_KEY = "_checksum"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NO_BRACKETS = rf'(?:{_STRING}|[^"\[\]{{}}]++)'

# The tokens of an array's inside. A flat record is one token, which makes the usual feed cheap.
_ARRAY_TOKEN = (
    rf'[\[{{]{_NO_BRACKETS}*+[\]}}]|{_STRING}|[\[\]{{}}]|[\s,]++|[^\s,"\[\]{{}}]++'
)
_SEPARATOR = r"\A[\s,]"

# The tokens of any text, valid or not: brackets, and whatever lies between them.
_ANY_TOKEN = rf"(?s)(?:\A\s*+\{{)?{_NO_BRACKETS}++|."
_NEXT_NUMBER_MEMBER = (
    rf'\G((?:\A\s*+\{{)?(?:{_STRING}|[^"\[{{:]++|:(?!\s*+[-0-9]))*+:\s*+)({_NUMBER})'
)
_NORMALIZABLE_NUMBER = r":\s*+(?:-0|-?[0-9]++[.eE])"


def decode_utf8(payload: Column) -> Column:
    """Bytes as text; null unless they are valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_json(text: Column) -> Column:
    """True if the text is one standard JSON value of any type."""
    boxed = concat(lit("["), text, lit("]"))
    return array_size(_parse_array(boxed)).eqNullSafe(1)


def is_array(text: Column) -> Column:
    """True if the text is one standard JSON array."""
    return _parse_array(text).isNotNull()


def is_object(text: Column) -> Column:
    """True if the text is one standard JSON object."""
    return _parse_object(text, _string_struct_ddl([])).isNotNull()


def object_fields(text: Column, keys: Sequence[str]) -> Column:
    """A struct with the values of these case-sensitive keys; null unless the text is one object.

    Every value is text, and a number reads as it was written. Absent keys and JSON nulls are
    null. Of a repeated key the last value counts.
    """
    return _let(
        _quote_numbers(text),
        lambda exact: _parse_object(exact, _string_struct_ddl(keys)),
    )


def object_members(text: Column) -> Column:
    """All top-level members as a map of text, repeated keys too; null unless it is one object.

    A number reads as it was written.
    """
    return _let(
        _quote_numbers(text), lambda exact: _parse_object(exact, "map<string,string>")
    )


def array_length(text: Column) -> Column:
    """The number of elements; null unless the text is one standard array."""
    return array_size(_parse_array(text))


def array_elements(text: Column) -> Column:
    """The JSON text of each element, as written; null unless the text is one standard array."""
    trimmed = btrim(text, lit(" \t\r\n"))
    inside = _let(trimmed, lambda whole: substring(whole, 2, length(whole) - 2))
    outermost = _let(regexp_extract_all(inside, lit(_ARRAY_TOKEN), 0), _join_bracketed)
    return when(
        is_array(text), F.filter(outermost, lambda token: ~token.rlike(_SEPARATOR))
    )


def to_object(*columns: Column | str) -> Column:
    """The columns as one JSON object, with nulls spelt out."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a costly value once, however often ``use`` refers to it."""
    return get(transform(array(value), use), 0)


def _quote_numbers(text: Column) -> Column:
    """An object's text with its top-level numbers in quotes, if the parser would respell any."""

    def quote(tokens: Column) -> Column:
        def quoted(token: Column, place: Column) -> Column:
            is_nested = (place > 0) & token.startswith("{")
            exact = regexp_replace(token, _NEXT_NUMBER_MEMBER, '$1"$2"')
            return when(is_nested, token).otherwise(exact)

        return concat_ws("", transform(_join_bracketed(tokens), quoted))

    tokens = regexp_extract_all(text, lit(_ANY_TOKEN), 0)
    return when(text.rlike(_NORMALIZABLE_NUMBER), _let(tokens, quote)).otherwise(text)


def _join_bracketed(tokens: Column) -> Column:
    """Join the tokens from each outermost opening bracket to its closing one, at any depth.

    The depth is back at zero after the k-th closing bracket just if the next opening one comes
    later, so comparing the two lists of places finds the outermost pairs in one pass.
    """

    def places_of(*brackets: str) -> Column:
        places = transform(
            tokens, lambda token, place: when(token.isin(*brackets), place)
        )
        return array_compact(places)

    def join(opens: Column, closes: Column) -> Column:
        end = size(tokens)
        starts = F.filter(
            opens, lambda at, k: at > coalesce(get(closes, k - 1), lit(-1))
        )
        ends = F.filter(closes, lambda at, k: at < coalesce(get(opens, k + 1), end))
        edges = sort_array(concat(starts, transform(ends, lambda at: at + 1)))
        stretches = zip_with(
            array_prepend(edges, 0),
            array_append(edges, end),
            lambda start, stop: F.slice(tokens, start + 1, stop - start),
        )

        def whole_if_bracketed(stretch: Column, k: Column) -> Column:
            return when(k % 2 == 1, array(concat_ws("", stretch))).otherwise(stretch)

        return flatten(transform(stretches, whole_if_bracketed))

    def join_if_any(opens: Column) -> Column:
        joined = _let(places_of("]", "}"), lambda closes: join(opens, closes))
        return when(size(opens) > 0, joined).otherwise(tokens)

    return _let(places_of("[", "{"), join_if_any)


def _string_struct_ddl(keys: Sequence[str]) -> str:
    return f"struct<{to_ddl(dict.fromkeys([*keys, _CHECKSUM_KEY], 'string'))}>"


def _parse_array(text: Column) -> Column:
    return _parse_strict(text, "array<string>", '["?"]', lambda item: get(item, 0))


def _parse_object(text: Column, sql_type: str) -> Column:
    template = f'{{"{_CHECKSUM_KEY}":"?"}}'
    return _parse_strict(text, sql_type, template, lambda item: item[_CHECKSUM_KEY])


def _parse_strict(
    text: Column, sql_type: str, template: str, checksum_of: Callable[[Column], Column]
) -> Column:
    """Parse text that must be exactly one value of the type; null otherwise.

    ``template`` dresses the checksum as a value of that type, and ``checksum_of`` undresses it.
    """
    checksum = xxhash64(text).cast("string")
    before, after = template.split("?")
    wrapped = concat(
        lit('{"pair":['), text, lit(f",{before}"), checksum, lit(after + "]}")
    )

    def first_item(parsed: Column) -> Column:
        pair = parsed["pair"]
        is_whole = (size(pair) == 2) & (checksum_of(get(pair, 1)) == checksum)
        return when(parsed["corrupt"].isNull() & is_whole, get(pair, 0))

    schema = f"pair array<{sql_type}>, corrupt string"
    return _let(from_json(wrapped, schema, _STRICT), first_item)
