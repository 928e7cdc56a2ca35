"""Strict parsing of JSON objects whose members may have any type.

``from_json`` alone is too permissive for unvalidated responses: it ignores trailing content and
does not distinguish ``12`` from ``"12"``. Every string in the input is therefore prefixed with a
marker, so values can be read as *tokens* that preserve their type. An unmarked sentinel object,
which no input can forge, is appended to verify that the parser consumed exactly the input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "'"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_ENVELOPE_SCHEMA = "objects array<map<string,string>>, broken string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "broken",
}


def json_members(text: Column | str) -> Column:
    """Return the ``key`` and ``value`` tokens of each member, preserving order and duplicate keys.

    The result is null unless ``text`` is exactly one valid JSON object. JSON null becomes a null token.
    """
    marked = F.regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1"')
    envelope = F.concat(F.lit('{"objects":['), marked, F.lit(',{"end":""}]}'))

    def extract_members(parsed: Column) -> Column:
        objects = parsed["objects"]
        has_sentinel = (F.size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), "end"
        )
        return F.when(
            parsed["broken"].isNull() & has_sentinel, F.map_entries(F.get(objects, 0))
        )

    return F.get(
        F.transform(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
            extract_members,
        ),
        0,
    )


def get_member(members_col: str, name: str) -> Column:
    """Return the value token of the last member named ``name`` in ``members_col``, or null."""
    position_sql = (
        f'array_position(reverse(`{members_col}`.key), "{_STRING_MARKER}{name}")'
    )
    return F.expr(f"get(reverse(`{members_col}`.value), int({position_sql}) - 1)")


def is_string(token: Column) -> Column:
    return F.startswith(token, F.lit(_STRING_MARKER))


def is_integer(token: Column) -> Column:
    """Check whether the token is an integer literal of any size. ``12.0`` does not qualify."""
    return F.regexp_like(token, F.lit(r"\A-?[0-9]+\z"))


def is_boolean(token: Column) -> Column:
    return token.isin("true", "false")


def as_string(token: Column) -> Column:
    """Return the value of a JSON string, or null for any other token."""
    return F.when(is_string(token), F.substr(token, F.lit(len(_STRING_MARKER) + 1)))


def as_integer(token: Column) -> Column:
    """Return the value of an integer literal that fits in 64 bits, or null for any other token."""
    return F.when(is_integer(token), token.try_cast("bigint"))


def as_flag(token: Column) -> Column:
    """Return false for null, false, zero or an empty string, array or object, and true otherwise."""
    falsy_pattern = (
        rf"\A(?:false|-?0(?:\.0+)?(?:[eE].*)?|{_STRING_MARKER}|\[\s*\]|\{{\s*\}})\z"
    )
    return ~F.regexp_like(F.coalesce(token, F.lit("false")), F.lit(falsy_pattern))
