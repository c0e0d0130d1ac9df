"""SQL expressions for parsing CSV lines whose schema is unknown at planning time.

Spark's CSV reader maps fields to a single schema by position, so reordered columns are silently
loaded into the wrong fields. Splitting lines into arrays lets one scan handle any mix of headers.
"""

from string import ascii_lowercase, ascii_uppercase

# A field ends at the next comma outside double quotes. Possessive quantifiers keep matching
# linear and avoid stack overflows on very long lines.
_FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"|")*+)'


def split_fields(line: str) -> str:
    """Split ``line`` into unquoted fields. Empty fields, even trailing ones, are empty strings."""
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat(',', {line}), r'{_FIELD_AFTER_COMMA}', 1),
            raw -> if(raw LIKE '"%"', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)),
        split({line}, ','))"""


def field_count(line: str) -> str:
    """Return the size of ``split_fields(line)`` without building the array."""
    unquoted_text = (
        f"""if(contains({line}, '"'), regexp_replace({line}, '"[^"]*+"', ''), {line})"""
    )
    return f"(octet_length({unquoted_text}) - octet_length(replace({unquoted_text}, ',')) + 1)"


def strip_carriage_return(line: str) -> str:
    """Strip the trailing CR left when CRLF-terminated text is split on LF."""
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def is_nameless(header_field: str) -> str:
    """Check whether a header field is empty or a spreadsheet placeholder like ``Unnamed: 11``."""
    return f"({header_field} = '' OR startswith({header_field}, 'Unnamed'))"


def fold_case(name: str) -> str:
    """Lowercase ``name`` for case-insensitive header comparison."""
    # The first call to ``lower`` takes seconds to load Unicode tables, so avoid it for ASCII names.
    ascii_lower_expr = f"translate({name}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return (
        f"if(length({name}) = octet_length({name}), {ascii_lower_expr}, lower({name}))"
    )


def folded_names(names: str) -> str:
    """Lowercase each element of the ``names`` array."""
    return f"transform({names}, spelled -> {fold_case('spelled')})"


def required_field_count(header_fields: str) -> str:
    """Return the minimum field count: the header length, excluding trailing empty fields."""
    return (
        f"array_max(transform({header_fields}, (field, i) -> if(field = '', 0, i + 1)))"
    )


def classify_ragged_record(num_fields: str, min_fields: str, max_fields: str) -> str:
    """Classify a record as ``short`` or ``long`` by field count, or null if it fits its header."""
    return f"CASE WHEN {num_fields} < {min_fields} THEN 'short' WHEN {num_fields} > {max_fields} THEN 'long' END"
