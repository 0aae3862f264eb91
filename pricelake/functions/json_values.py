"""Strict JSON handling on top of Spark's streaming parser and its variant type.

Valid JSON is exactly one value of any type with no trailing content. Duplicate keys resolve to
the last value, which requires a session set up by ``runtime.configure``.

Objects and arrays are parsed member by member, so their size is not limited. Valid JSON that
exceeds one of the parser's remaining limits fails the job; it is never reported as invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.binding import let

_MAX_DEPTH = 990
_PARSER_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}',
    'maxNumLen', '{2**31 - 1}',
    'columnNameOfCorruptRecord', 'refused'
)"""

_WHITE_SPACE = " \t\r\n"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_BETWEEN_NUMBERS = rf'(?:"{_STRING_BODY}"|[^"0-9-])'

# Matches from the end of the previous match through the next well-formed string or number.
_NEXT_TOKEN = (
    r'\G([^"0-9-]*+)'
    r'(?:(")(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)

# Numbers that a variant could round or overflow: very long digit strings and extreme exponents.
_PRECISION_SENSITIVE_NUMBER = (
    r"[0-9](?<![0-9.][0-9])"
    r"(?:[0-9.]{37}|[0-9.]{15,}+[eE]|[0-9.]*+[eE](?:\+?0*[1-9][0-9]|-[0-9]{3}))"
)


def _first_character(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(_WHITE_SPACE)), 1, 1)


def _build_parse_sql(text: str, field: str = "skipped int") -> str:
    """Build SQL that parses ``{"v": text}`` as a struct with one ``field``; null on failure.

    Spark stops parsing after the first value and ignores trailing content. Only a single value is
    valid both as the sole element of an array and as an object member, so both are checked.
    """
    return f"""case when json_array_length('[' || {text} || ']') = 1 then get(filter(
        array(from_json('{{"v":' || {text} || '}}', '{field}, refused string', {_PARSER_OPTIONS})),
        parsed -> parsed.refused is null
    ), 0) end"""


_RAISE_PARSER_LIMIT_ERROR = f"""raise_error(
    'a JSON text is beyond the limits of the parser: {_MAX_DEPTH} levels of nesting,'
    ' 50,000 characters in a key, or 128 MB in one member. It begins with ' || left(json, 100)
)"""

_IS_TOO_DEEP = rf"""aggregate(
    transform(regexp_extract_all(skeleton, r'[\[\]{{}}]', 0), b -> if(b in ('[', '{{'), 1, -1)),
    struct(0 as now, 0 as most),
    (depth, step) -> struct(depth.now + step as now, greatest(depth.most, depth.now) as most),
    depth -> depth.now = 0 and depth.most > {_MAX_DEPTH}
)"""

# Rechecks the syntax of text the parser rejected, with each string and number reduced to one digit.
_HAS_VALID_SYNTAX = f"""exists(
    array(regexp_replace(json, r'{_NEXT_TOKEN}', '$1$2 0 $2')),
    skeleton -> {_build_parse_sql("skeleton")} is not null or if({_IS_TOO_DEEP}, {_RAISE_PARSER_LIMIT_ERROR}, false)
)"""


def _eval_with_json(text: Column, sql: str) -> Column:
    """Evaluate ``sql`` with the name ``json`` bound to ``text``."""
    return F.call_function("transform", F.array(text), F.expr(f"json -> {sql}"))[0]


def _parse_as(text: Column, data_type: str, prefix: str = "") -> Column:
    """Parse ``text`` as ``data_type``; null unless it is valid JSON starting with ``prefix``."""
    parse_sql = _build_parse_sql("json", f"v {data_type}")
    value_sql = f"coalesce(({parse_sql}).v, if({_HAS_VALID_SYNTAX}, {_RAISE_PARSER_LIMIT_ERROR}, null))"
    has_prefix_sql = f"startswith(trim(leading '{_WHITE_SPACE}' from json), '{prefix}')"
    return _eval_with_json(text, f"if({has_prefix_sql}, {value_sql}, null)")


def is_valid(text: Column) -> Column:
    """Return true for valid JSON of any type and size; false for null, empty or malformed text."""
    return _eval_with_json(
        text, f"{_build_parse_sql('json')} is not null or {_HAS_VALID_SYNTAX}"
    )


def json_text_kind(text: Column) -> Column:
    """Return the JSON type name of text that is known to be valid JSON."""
    first_char = _first_character(text)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def variant_kind(value: Column) -> Column:
    """Return the JSON type name of a variant; null if the input is SQL NULL."""
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    kind_by_type = F.expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    kind = F.coalesce(F.try_element_at(kind_by_type, type_name), F.lit("number"))
    return F.when(value.isNotNull(), kind)


def parse_json_string(text: Column) -> Column:
    """Decode a valid JSON string literal; null for any other text."""
    return _parse_as(text, "string", '"')


def undo_double_encoding(text: Column) -> Column:
    """Decode one level of JSON string encoding, leaving any other text unchanged."""
    return F.coalesce(parse_json_string(text), text)


def parse_json_object(text: Column, value_type: str = "variant") -> Column:
    """Parse a JSON object into a map; null unless the text is a valid JSON object.

    Members that cannot be cast to ``value_type`` become null.
    """
    # Rebuilding the map deduplicates its keys, keeping the last value of each.
    variants = F.map_concat(_parse_as(text, "map<string,variant>", "{"))
    if value_type == "variant":
        return variants
    return F.transform_values(
        variants, lambda _, value: F.try_variant_get(value, "$", value_type)
    )


def member_count(text: Column) -> Column:
    """Count the distinct top-level keys; null unless the text is a valid JSON object."""
    return F.array_size(F.map_keys(parse_json_object(text)))


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def normal_form(text: Column, member: str | None = None) -> Column:
    """Normalize valid JSON to a compact form with sorted, deduplicated keys and uniform escapes.

    If ``member`` is given, return only that member of an object; null if it is absent.
    """

    def reserialize(source: Column, is_escaped: Column) -> Column:
        if member is not None:
            key = F.when(is_escaped, f"s{member}").otherwise(member)
            return F.to_json(F.try_element_at(parse_json_object(source), key))
        entries = F.array_sort(
            F.map_entries(parse_json_object(source)), _compare_by_key
        )
        elements = _parse_as(source, "array<variant>", "[")
        other = _parse_as(source, "variant")
        return F.coalesce(
            *map(F.to_json, (F.map_from_entries(entries), elements, other))
        )

    def normalize(needs_escaping: Column) -> Column:
        source = F.when(needs_escaping, _escape_numbers(text)).otherwise(text)
        serialized = let(source, lambda x: reserialize(x, needs_escaping))
        return let(
            serialized,
            lambda x: F.when(needs_escaping, _unescape_numbers(x)).otherwise(x),
        )

    return let(text.rlike(_PRECISION_SENSITIVE_NUMBER), normalize)


def _compare_by_key(one: Column, other: Column) -> Column:
    return F.when(one.key < other.key, -1).when(one.key > other.key, 1).otherwise(0)


def _escape_numbers(text: Column) -> Column:
    """Prefix strings with ``s``, and quote precision-sensitive numbers with an ``n`` prefix."""
    prefixed_text = F.regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"')
    skip_pattern = (
        f"(?:{_BETWEEN_NUMBERS}|(?!-?{_PRECISION_SENSITIVE_NUMBER}){_NUMBER})*+"
    )
    return F.regexp_replace(prefixed_text, rf"\G({skip_pattern})({_NUMBER})", '$1"n$2"')


def _unescape_numbers(text: Column) -> Column:
    return F.regexp_replace(text, f'"n([^"]*)"|(")s({_STRING_BODY}")', "$1$2$3")


def value_digest(normalized: Column) -> Column:
    """Hash normalized JSON so that equal numbers (``1``, ``1.0``, ``10e-1``) hash the same."""

    def normalize_token(token: Column) -> Column:
        is_number = F.contains(F.lit("-0123456789"), F.substring(token, 1, 1))
        return F.when(is_number, _to_scientific_notation(token)).otherwise(token)

    tokens = F.regexp_extract_all(
        normalized, F.lit(f"{_BETWEEN_NUMBERS}++|{_NUMBER}"), 0
    )
    return F.sha2(F.array_join(F.transform(tokens, normalize_token), ""), 256)


def _to_scientific_notation(number: Column) -> Column:
    """Format a JSON number as its sign, significant digits and magnitude, without rounding."""
    mantissa = F.substring_index(F.substring_index(number, "e", 1), "E", 1)
    exponent = F.substr(number, F.length(mantissa) + 2)
    padded = F.replace(mantissa, F.lit("."))
    leading_zeros = F.length(padded) - F.length(F.ltrim(padded, F.lit("-0")))
    magnitude = F.length(F.substring_index(mantissa, ".", 1)) - leading_zeros
    magnitude += F.when(exponent == "", 0).otherwise(exponent.try_cast("decimal(17,0)"))
    digits = F.trim(padded, F.lit("-0"))
    sign = F.when(number.startswith("-"), "-")
    return F.when(digits == "", "0").otherwise(
        F.concat_ws("e", sign, digits, magnitude)
    )
