"""SQL expressions for text files: number formatting, line splitting, and CSV and JSON parsing."""

from opslake.functions.readings import is_blank

_BYTE_ORDER_MARK = "\ufeff"
_END_SENTINEL = "end of the JSON text"
_MAX_VARIANT_BYTES = 128 * 2**20
_STRICT_JSON = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'fault')"""
_RECORD_TOO_LARGE_ERROR = (
    "raise_error('a single JSON record is larger than Spark can hold')"
)


def strip_byte_order_mark(text: str) -> str:
    return f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def plain_digits(number: str) -> str:
    """Format a double without scientific notation, which the sources never use and the field parsers reject."""
    fixed_point = rf"regexp_replace(format_string('%.340f', {number}), r'\.?0+\z', '')"
    return f"if({_uses_plain_notation(number)}, string({number}), {fixed_point})"


def json_number(number: str) -> str:
    """Convert a double to a variant that serializes without an exponent, quoted if too long for a decimal."""
    text = plain_digits(number)
    fixed_point = (
        f"if(length({text}) <= 38, parse_json({text}), cast({text} AS variant))"
    )
    return (
        f"if({_uses_plain_notation(number)}, cast({number} AS variant), {fixed_point})"
    )


def split_nonblank_lines(text: str) -> str:
    """Split ``text`` on LF or CRLF and drop blank lines."""
    return rf"filter(split({text}, r'\r?\n|\r\z'), line -> NOT {is_blank('line')})"


def csv_fields(line: str) -> str:
    """Split a CSV line into any number of unquoted fields, returning null if a quote is unclosed.

    ``from_csv`` is unsuitable because it needs the column order in advance, which varies by file.
    """
    # Possessive quantifiers keep the match iterative, so a very long field cannot overflow the stack.
    raw_fields = (
        f"""regexp_extract_all(concat({line}, ','), '((?:"[^"]*+"|[^",]++)*+),', 1)"""
    )
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN regexp_count({line}, '"') & 1 = 0 THEN transform({raw_fields}, field -> {unquoted})
    END"""


def parse_json_variant(text: str) -> str:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value, so two concatenated records would be accepted as one. Wrapping
    the text in an array with a sentinel as the second element detects trailing content.
    """
    pair = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    is_single_value = f"try_variant_get(pair, '$[1]', 'string') = '{_END_SENTINEL}'"
    fallback = f"if(octet_length({text}) > {_MAX_VARIANT_BYTES}, {_RECORD_TOO_LARGE_ERROR}, NULL)"
    return f"transform(array({pair}), pair -> if({is_single_value}, variant_get(pair, '$[0]'), {fallback}))[0]"


def parse_json_document(text: str, schema: str) -> str:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one JSON value of that type.

    The variant size limit does not apply to the document, but an oversized variant within it raises an error.
    """

    def parse(fields: str) -> str:
        wrapped_json = f"""concat('{{"values":[', {text}, '],"has_end":true}}')"""
        return f"from_json({wrapped_json}, '{fields} has_end boolean, fault string', {_STRICT_JSON})"

    return f"""transform(array({parse(f"values array<{schema}>,")}), parsed -> CASE
        WHEN parsed.has_end AND parsed.fault IS NULL AND size(parsed.values) = 1 THEN parsed.values[0]
        WHEN octet_length({text}) > {_MAX_VARIANT_BYTES} AND {parse("")}.fault IS NULL THEN {_RECORD_TOO_LARGE_ERROR}
    END)[0]"""


def json_fields(value: str) -> str:
    """Convert a JSON object to a string map, with numbers in fixed-point notation; null for non-objects."""
    is_scientific = "schema_of_variant(field) = 'DOUBLE'"
    normalized_value = f"if(contains(text, 'E') AND {is_scientific}, {plain_digits('double(field)')}, text)"
    normalized_map = f"""map_zip_with(
        texts, variant_get({value}, '$', 'map<string, variant>'), (name, text, field) -> {normalized_value})"""
    has_exponent = r"array_join(map_values(texts), ' ') RLIKE r'\.\d+E'"
    string_map = f"try_variant_get({value}, '$', 'map<string, string>')"
    return f"transform(array({string_map}), texts -> if({has_exponent}, {normalized_map}, texts))[0]"


def json_objects(elements: str) -> str:
    """Filter an array of variants to its JSON objects."""
    return f"filter({elements}, element -> try_variant_get(element, '$', 'struct<any: variant>') IS NOT NULL)"


def is_json_string(value: str, path: str) -> str:
    return f"""startswith(to_json(try_variant_get({value}, '{path}')), '"')"""


def _uses_plain_notation(number: str) -> str:
    return f"({number} = 0 OR (abs({number}) >= 1e-3 AND abs({number}) < 1e7)) IS NOT FALSE"
