"""Strict JSON parsing for string columns.

``from_json`` alone is lenient: it coerces numbers to strings, accepts single quotes and ignores trailing
content. These parsers return null for anything but valid JSON of the expected shape.
"""

from stillroom.functions import sql

# RFC 8259 tokens. Possessive quantifiers prevent regex stack overflows on long inputs.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_ISO_TIMESTAMP = r"\A(\d{4})-?(\d\d)-?(\d\d)[Tt ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(?:[Zz]|([+-]\d\d)(?::?(\d\d))?)\z"


def _container_pattern(opening: str, item: str, closing: str) -> str:
    items = f"(?:{item}{_WHITESPACE}(?:,{_WHITESPACE}{item}{_WHITESPACE})*+)?"
    return sql.text(
        rf"\A{_WHITESPACE}{opening}{_WHITESPACE}{items}{closing}{_WHITESPACE}\z"
    )


def is_string_array(json: str) -> str:
    """Check whether the text is a JSON array containing only strings. Never returns null."""
    pattern = _container_pattern(r"\[", _STRING, r"\]")
    return f"({json} IS NOT NULL AND {json} RLIKE {pattern})"


def is_number_object(json: str) -> str:
    """Check whether the text is a JSON object with only numeric values. Never returns null."""
    pattern = _container_pattern(
        r"\{", f"{_STRING}{_WHITESPACE}:{_WHITESPACE}{_NUMBER}", r"\}"
    )
    return f"({json} IS NOT NULL AND {json} RLIKE {pattern})"


def parse_string_array(json: str) -> str:
    """Parse the text as ``array<string>``, or return null if invalid."""
    return f"if({is_string_array(json)}, from_json({json}, 'array<string>'), NULL)"


def parse_number_object(json: str) -> str:
    """Parse the text as ``map<string,double>``, or return null if invalid. Duplicate keys keep their last value."""
    return sql.let(
        "parsed",
        f"if({is_number_object(json)}, from_json({json}, 'map<string,double>'), NULL)",
        f"if(size(array_distinct(map_keys(parsed))) < size(parsed), {map_from_entries_keep_last('map_entries(parsed)')}, parsed)",
    )


def map_from_entries_keep_last(entries: str, key: str = "key") -> str:
    """Build a map from an array of entries. A duplicate key keeps its first position and its last value."""
    keys = f"array_distinct({entries}.{key})"
    last_entry = f"element_at(filter({entries}, pair -> pair.{key} = wanted), -1)"
    return f"map_from_entries(if(size({keys}) < size({entries}), transform({keys}, wanted -> {last_entry}), {entries}))"


def parse_object_fields(json: str, *fields: str) -> str:
    """Parse the named fields into a struct of variants, or return null unless the text is exactly one JSON object.

    The text is wrapped in an array, followed by a sentinel that it can't contain (its own MD5). Finding the
    sentinel as the second element proves that the object had no trailing content.
    """
    fields_ddl = ", ".join(f"{sql.name(field)}: variant" for field in fields)
    wrapped_json = f"""concat('[', {json}, ', {{"end_mark": "', md5({json}), '"}}]')"""
    return sql.let(
        "objects",
        f"from_json({wrapped_json}, 'array<struct<{fields_ddl}, end_mark: string>>', {_STRICT_OPTIONS})",
        f"if(get(objects, 1).end_mark = md5({json}), objects[0], NULL)",
    )


def as_string(variant: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def as_integer(variant: str) -> str:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', bigint({variant}), NULL)"


def as_timestamp(variant: str) -> str:
    """Return the value as a timestamp if it is an ISO 8601 string with a UTC offset, otherwise null."""
    parts = f"split(regexp_replace(stamp, {sql.text(_ISO_TIMESTAMP)}, '$1-$2-$3T$4:$5:|$6|$7|$8|$9'), '[|]')"
    canonical = (
        "concat(part[0], lpad(part[1], 2, '0'), '.', rpad(part[2], 6, '0'),"
        " if(part[3] = '', '+00', part[3]), ':', lpad(part[4], 2, '0'))"
    )
    timestamp = sql.let("part", parts, f"try_cast({canonical} AS timestamp)")
    return sql.let(
        "stamp",
        as_string(variant),
        f"if(stamp RLIKE {sql.text(_ISO_TIMESTAMP)}, {timestamp}, NULL)",
    )
