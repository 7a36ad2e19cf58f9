"""Strict parsing of JSON objects with arbitrary keys."""

# Prefix added to every key and string value of a parsed object. Non-string values never start with it.
STRING_MARKER = "~"


def wrap_json(json_text: str) -> str:
    """Wrap the JSON text in an array and parse it. This is expensive, so compute it once and pass it to ``members``."""
    # from_json cannot distinguish "1" from 1 and ignores trailing text. To detect both, prefix every
    # string and parse the text inside an array that must end with a sentinel, the only unprefixed key.
    prefixed_json = rf"""regexp_replace({json_text}, r'"((?:[^"\\]++|\\.)*+)"', '"{STRING_MARKER}$1"')"""
    return f"""from_json(concat('[', {prefixed_json}, ',{{"end":0}}]'), 'array<map<string,string>>',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""


def members(parsed: str) -> str:
    """Return the members as a string map, keeping duplicate keys, or null unless the text is exactly one object."""
    return f"if(array_size({parsed}) = 2 AND map_contains_key(get({parsed}, 1), 'end'), get({parsed}, 0), NULL)"


def has_duplicate_keys(map_expr: str) -> str:
    return f"(size(array_distinct(map_keys({map_expr}))) < size({map_expr}))"
