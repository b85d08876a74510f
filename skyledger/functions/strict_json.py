"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` accepts trailing content and tokens such as ``+INF``, parses the *string*
``"NaN"`` as a number, reformats numbers, and does not distinguish type mismatches from syntax
errors. Here a malformed document parses to null, while a type mismatch nulls only the affected
member. Unquoted ``NaN`` and ``Infinity`` are numbers, duplicate keys resolve to the last value,
and unknown members may be of any size.

If the fast-path parse is ambiguous, the document is reparsed with every string and number
*tagged*, as in ``{" humidity": "61.50 "}``: strings get a leading space, and numbers become strings
with a trailing space. Each value then retains both its type and its exact source text when read as
a string. A member whose name exceeds the parser's limit is split in two, as in
``"name": " long", "value": "1 "``. These two keys have no leading space, so they cannot collide
with keys from the input.

The expressions are generated from the schema and have hundreds of nodes, so they are built as SQL
strings and sent to the JVM in a single call.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

_TEXT_COL = "_json_text"
# The sentinel key is random so that the input cannot spoof it.
_SENTINEL = f"s{secrets.token_hex(8)}"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxNestingDepth": str(2**31 - 1),
}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)"

# The parser rejects names over 50,000 UTF-16 code units. Names below this character count are safe.
_LONG_NAME_CHARS = 24_000
# The parser can skip values of any depth, but can only return them as text up to this depth.
_MAX_TEXT_DEPTH = 1000

# Possible first characters of a tagged value, by JSON type. Anything else is a number.
_TYPE_STARTS = {"string": " ", "boolean": "tf", "object": "{", "array": "["}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``, or null if it is not a JSON object.

    A well-typed document is parsed only once. String fields accept any value as its JSON text.
    """
    needs_reparse = " OR ".join(_reparse_conditions("doc", schema))
    fast_path_sql = _strict_parse_sql(
        _TEXT_COL, schema.simpleString(), f"if({needs_reparse}, NULL, doc)"
    )
    tagged = _limit_depth(_tag_scalars(), _nesting_depth(schema))
    fallback_sql = _strict_parse_sql(
        tagged, _string_schema_ddl(schema), _cast_members("doc", schema)
    )
    return _with_parsed(
        df, output_col, text, f"coalesce({fast_path_sql}, {fallback_sql})"
    )


def with_json_members(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add the array column ``output_col`` with a JSON object's members in document order.

    Each element has a ``name``, a ``json_type`` and its value as ``text``. The column is null if
    the input is not a JSON object.
    """
    type_starts = _TYPE_STARTS.items()
    cases = " ".join(
        f"WHEN contains('{chars}', left(m.value, 1)) THEN '{type_name}'"
        for type_name, chars in type_starts
    )
    json_type = f"CASE WHEN m.value IS NULL THEN 'null' {cases} ELSE 'number' END"
    fields = f"'name', substr(m.key, 2), 'json_type', {json_type}, 'text', {_untag_value('m.value')}"
    is_last = "NOT array_contains(slice(listed.key, place + 2, size(listed)), m.key)"
    deduplicated = (
        "if(size(array_distinct(listed.key)) = size(listed), listed,"
        f" filter(listed, (m, place) -> {is_last}))"
    )
    member_structs = f"transform({deduplicated}, m -> named_struct({fields}))"
    members = _let("listed", _merge_split_entries("doc"), member_structs)
    parse_sql = _strict_parse_sql(
        _limit_depth(_tag_scalars()), "map<string, string>", members
    )
    return _with_parsed(df, output_col, text, parse_sql)


def with_json_entries(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add an array column of a JSON object's ``(key, value)`` strings, keeping duplicate keys."""
    return _with_parsed(
        df,
        output_col,
        text,
        _strict_parse_sql(_TEXT_COL, "map<string, string>", "map_entries(doc)"),
    )


def _with_parsed(
    df: DataFrame, output_col: str, text: Column, parse_sql: str
) -> DataFrame:
    # The generator blocks predicate pushdown, which would duplicate the parse in each filter.
    single_row = F.expr(f"explode(array({parse_sql}))")
    return (
        df.withColumn(_TEXT_COL, text)
        .withColumn(output_col, single_row)
        .drop(_TEXT_COL)
    )


def _strict_parse_sql(text: str, type_ddl: str, result_sql: str) -> str:
    """Build SQL that parses ``text`` into ``doc`` and evaluates ``result_sql`` on it.

    The result is null unless the text is exactly one value of ``type_ddl``. The text is wrapped as
    the first member of an object whose second member is the sentinel. The wrapper parses to just
    these two members only if the text has no trailing content and nothing left unterminated.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":{{"":', {text}, ',"{_SENTINEL}":null}}}}')"""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _PARSER_OPTIONS.items()
    )
    parse_sql = f"from_json({wrapped}, '{_SENTINEL} map<string, {type_ddl}>, fault string', map({options}))"
    is_valid = f"p.fault IS NULL AND map_keys(p.{_SENTINEL}) = array('', '{_SENTINEL}')"
    results = f"transform(map_values(p.{_SENTINEL}), doc -> if(doc IS NULL, NULL, {result_sql}))"
    return _let("p", parse_sql, f"if({is_valid}, {results}[0], NULL)")


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` via a one-element array, so it is evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _reparse_conditions(value: str, data_type: DataType) -> list[str]:
    """Return SQL predicates that detect ambiguous results from the fast-path parse.

    A non-finite number may have been a string, and JSON-like text may have been reformatted.
    """
    if isinstance(data_type, StructType):
        return [
            cond
            for field in data_type
            for cond in _reparse_conditions(f"{value}.{field.name}", field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [
            f"exists({value}, item -> {' OR '.join(_reparse_conditions('item', data_type.elementType))})"
        ]
    if isinstance(data_type, DoubleType):
        return [f"abs({value}) >= double('inf')"]
    return [rf"""{value} RLIKE r'\A(?:[\[{{"]|-?[0-9]++(?:\.|\z))'"""]


def _tag_scalars() -> str:
    """Build SQL that tags strings and numbers. The output is valid JSON only if the input is."""
    token_pattern = rf'"({_STRING_BODY})(?:"|\z)|({_NUMBER})(?!\s*+:)'
    tagged = f"""regexp_replace({_TEXT_COL}, r'{token_pattern}', '"$2 $1"')"""
    long_name_pattern = (
        rf'"(?:[^"\\]|\\.){{{_LONG_NAME_CHARS}}}+{_STRING_BODY}"(?=\s*+:)'
    )
    split_pattern = rf'\G((?:[^"]++|(?!{long_name_pattern})"{_STRING_BODY}")*+)({long_name_pattern})'
    split = f"""regexp_replace({tagged}, r'{split_pattern}', '$1"name":$2,"value"')"""
    return f"if(octet_length({_TEXT_COL}) > {_LONG_NAME_CHARS}, {split}, {tagged})"


def _nesting_depth(data_type: DataType) -> int:
    """Return the maximum nesting depth of structs and arrays in a type."""
    if isinstance(data_type, StructType):
        return 1 + max(_nesting_depth(field.dataType) for field in data_type)
    return (
        1 + _nesting_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def _limit_depth(tagged: str, depth: int = 1) -> str:
    """Build SQL that keeps a tagged object's values at ``depth`` readable as their JSON text.

    If the object is valid and has enough brackets to exceed the parser's depth limit, values that
    are nested too deeply are converted to strings.
    """
    may_exceed_limit = rf"regexp_count(t, r'[\[{{]') > {_MAX_TEXT_DEPTH}"
    is_valid = _strict_parse_sql("t", "struct<unused: int>", "true")
    token_pattern = rf'[\[\]{{}}]|"{_STRING_BODY}"|[^"\[\]{{}}\s]++'
    quoted = _let(
        "tokens",
        f"regexp_extract_all(t, r'{token_pattern}', 0)",
        _quote_deep_values("tokens", depth),
    )
    return _let("t", tagged, f"if({may_exceed_limit} AND {is_valid}, {quoted}, t)")


def _quote_deep_values(tokens: str, depth: int) -> str:
    """Build SQL that splits ``tokens`` around overly nested values and quotes those segments."""
    depth_delta = "int(token IN ('[', '{')) - int(token IN (']', '}'))"
    ends_deep_value = f"s.is_deep AND s.depth + {depth_delta} = {depth}"
    initial_state = "named_struct('n', 0, 'depth', 0, 'opened', 0, 'is_deep', false, 'cuts', array(0))"
    next_state = (
        f"named_struct('n', s.n + 1, 'depth', s.depth + {depth_delta},"
        f" 'opened', if(s.depth = {depth}, s.n, s.opened),"
        f" 'is_deep', (s.is_deep OR s.depth >= {_MAX_TEXT_DEPTH}) AND NOT ({ends_deep_value}),"
        f" 'cuts', if({ends_deep_value}, concat(s.cuts, array(s.opened, s.n + 1)), s.cuts))"
    )
    segment = (
        f"array_join(slice({tokens}, cut + 1, nvl(get(s.cuts, i + 1), s.n) - cut), '')"
    )
    quoted = rf"""concat('"', regexp_replace({segment}, r'["\\]', r'\\$0'), '"')"""
    joined = f"array_join(transform(s.cuts, (cut, i) -> if(i % 2 = 0, {segment}, {quoted})), '')"
    return f"aggregate({tokens}, {initial_state}, (s, token) -> {next_state}, s -> {joined})"


def _merge_split_entries(tagged: str) -> str:
    """Build SQL that lists a tagged object's entries, merging members split for a long name."""
    name = f"if(e.key = 'value', map_values({tagged})[place - 1], e.key)"
    entry = f"if(e.key = 'name', NULL, named_struct('key', {name}, 'value', e.value))"
    return f"array_compact(transform(map_entries({tagged}), (e, place) -> {entry}))"


def _untag_value(tagged: str) -> str:
    """Build SQL that strips tags, yielding a string's content or any other value's JSON text."""
    token_pattern = f'"([^ "]++) "|(") ({_STRING_BODY}")|"name":|,"value"'
    json_text = f"rtrim(regexp_replace({tagged}, r'{token_pattern}', '$1$2$3'))"
    return f"if(startswith({tagged}, ' '), substr({tagged}, 2), {json_text})"


def _string_schema_ddl(schema: StructType) -> str:
    return f"struct<{', '.join(f'` {field.name}`: string' for field in schema)}>"


def _cast_members(tagged_struct: str, schema: StructType) -> str:
    cast_fields = [
        f"'{field.name}', {_cast_value(f'{tagged_struct}.` {field.name}`', field.dataType)}"
        for field in schema
    ]
    return f"named_struct({', '.join(cast_fields)})"


def _cast_value(tagged: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to ``data_type``, with null for each type mismatch."""
    if isinstance(data_type, StructType):
        tagged_struct = f"from_json(if(startswith({tagged}, '{{'), {tagged}, NULL), '{_string_schema_ddl(data_type)}')"
        return f"if({tagged} IS NULL, NULL, {_let('texts', tagged_struct, _cast_members('texts', data_type))})"
    if isinstance(data_type, ArrayType):
        items = (
            f"from_json(if(startswith({tagged}, '['), {tagged}, NULL), 'array<string>')"
        )
        return (
            f"transform({items}, item -> {_cast_value('item', data_type.elementType)})"
        )
    if isinstance(data_type, DoubleType):
        return f"if(startswith({tagged}, ' '), NULL, try_cast({tagged} AS double))"
    return _untag_value(tagged)
