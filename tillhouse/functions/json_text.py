"""SQL expressions for writing and parsing rescued JSON, which may arrive truncated or malformed."""

from collections.abc import Mapping

from tillhouse.functions.names import literal, quoted

# Match an opening brace followed only by JSON tokens. Spark's parser alone would also accept
# single quotes and unescaped control characters.
_OBJECT_TOKENS = r'^\s*+\{(?:"(?:[^"\\\x00-\x1f]++|\\.)*+"|[-+.:,{}\[\]\w\s]++)*+\z'


def json_object(fields: Mapping[str, str]) -> str:
    """Serialize the non-null ``fields`` as a JSON object, preserving their order."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"to_json(named_struct({pairs}), map('ignoreNullFields', 'true'))"


def is_json_object(text: str) -> str:
    """Check whether ``text`` is exactly one complete JSON object."""
    # Spark ignores content after the closing brace. Wrapping in an array makes that a parse error.
    is_single_value = f"json_array_length(concat('[', {text}, ',0]')) <=> 2"
    return f"({text} RLIKE r'{_OBJECT_TOKENS}' AND {is_single_value})"


def member_names(text: str) -> str:
    """Return the distinct top-level keys, or null if ``text`` is not a complete JSON object."""
    return f"CASE WHEN {is_json_object(text)} THEN array_distinct(json_object_keys({text})) END"


def string_member(text: str, key: str) -> str:
    """Return the value at ``key`` in a complete JSON object if it is a string, otherwise null."""
    value = f"from_json({text}, {literal(f'{quoted(key)} variant')}).{quoted(key)}"
    is_string = f"schema_of_variant({value}) = 'STRING'"
    return f"CASE WHEN {is_json_object(text)} AND {is_string} THEN string({value}) END"


def parse_string_map(text: str) -> str:
    """Parse a JSON object with string values into a map."""
    return f"from_json({text}, 'map<string,string>')"
