"""SQL expressions that parse and validate a payload's `content`.

Each parse expression returns a *parse result*: a struct of `problem` (null, 'corrupt' or 'no_data'), the provider's
`reason` for returning no data, and the parsed `body`. The expressions never raise on malformed input.
"""

from __future__ import annotations

from collections.abc import Mapping

from voltframe.functions.literals import literal, literal_list
from voltframe.functions.numbers import parse_number
from voltframe.functions.times import parse_date

_CSV_PARSERS = {"date": parse_date, "double": parse_number}
# Matches a comma and captures the next field: the quoted text if the whole field is quoted, else up to the next comma.
_CSV_FIELD = r',"?((?<=")(?:[^"]++|"")*+(?="(?:,|\z))|(?<=,)[^,]*)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def let_expr(name: str, value: str, result: str) -> str:
    """Build an expression that evaluates `value` once and binds it to `name` within `result`."""
    return f"transform(array({value}), {name} -> {result})[0]"


def reading(problem: str, body: str, reason: str = "NULL") -> str:
    """Build a parse result struct."""
    return f"struct(string({problem}) AS problem, string({reason}) AS reason, {body} AS body)"


def xml_parse_expr(source: str) -> str:
    """Build a source's parse result from the `xml` column, which holds the output of `members.parse_bodies`."""
    return reading("xml.problem", f"xml.{source}", "xml.reason")


def json_parse_expr(schema: str) -> str:
    """Build an expression that parses the content as exactly one JSON value.

    Spark's parser ignores anything after the first value. Appending a sentinel forces it to consume the whole text, and
    only a single value is valid when embedded in both an array and an object. The variant parser is not used because it
    rejects duplicate keys, which are valid JSON.
    """
    strict_options = f"map({literal_list(item for option in _STRICT_JSON.items() for item in option)})"
    valid_in_array = f"array_size(from_json(concat('[', json, ',0]'), 'array<string>', {strict_options})) = 2"
    valid_in_object = f"""from_json(concat('{{"_value":', json, ',"_end":0}}'), '_end int', {strict_options})._end = 0"""
    problem = f"IF({valid_in_array} AND {valid_in_object}, NULL, 'corrupt')"
    return let_expr(
        "json",
        _decode_utf8("content"),
        reading(problem, f"from_json(json, {literal(schema)})"),
    )


def csv_parse_expr(schema: Mapping[str, str]) -> str:
    """Build an expression that parses CSV lines into structs of dates and doubles.

    Fields are resolved by name against the header, which must contain all of them. Quoted fields may contain commas and
    doubled quotes. Multiline records are not supported, so an unbalanced quote can't corrupt subsequent records.
    """
    field_indexes = f"transform(array({literal_list(schema)}), field -> int(array_position({_split_csv_line('lines[0]')}, field)) - 1)"
    record_fields = ", ".join(
        f"{_CSV_PARSERS[data_type](f'get(cells, places[{i}])')} AS {field}"
        for i, (field, data_type) in enumerate(schema.items())
    )
    split_lines = (
        f"transform(slice(lines, 2, size(lines)), line -> {_split_csv_line('line')})"
    )
    result = reading(
        "IF(array_min(places) >= 0, NULL, 'corrupt')",
        f"transform({split_lines}, cells -> struct({record_fields}))",
    )
    return let_expr(
        "lines",
        rf"split({_strip_bom('string(content)')}, r'\r?\n|\r\z')",
        let_expr("places", field_indexes, result),
    )


def conditional_parse_expr(branches: Mapping[str, tuple[str, str]]) -> str:
    """Dispatch to the named (condition, parse expression) branch that matches. The body has one field per branch."""
    branch_results = ", ".join(
        f"IF({condition}, {parse_expr}, NULL) AS {name}"
        for name, (condition, parse_expr) in branches.items()
    )
    problems, reasons = (
        ", ".join(f"tried.{name}.{field}" for name in branches)
        for field in ("problem", "reason")
    )
    bodies = ", ".join(f"tried.{name}.body AS {name}" for name in branches)
    result = reading(
        f"coalesce({problems})", f"struct({bodies})", f"coalesce({reasons})"
    )
    return let_expr("tried", f"struct({branch_results})", result)


def _split_csv_line(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, r'{_CSV_FIELD}')"


def _decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8 and strip any BOM. Invalid UTF-8 yields null."""
    return _strip_bom(f"try_validate_utf8(string({content}))")


def _strip_bom(text: str) -> str:
    return f"trim(LEADING '\N{BYTE ORDER MARK}' FROM {text})"
