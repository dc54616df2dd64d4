"""Validate JSON values against JSON Schemas using column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    sha2,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from areapulse.functions.columns import any_of

# Maps each JSON Schema type to a regex for the prefix of Spark's variant type name.
_TYPE_PATTERNS = {
    "object": "^OBJECT",
    "array": "^ARRAY",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
    "null": "^VOID",
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    *_OBJECT_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {"title", "description", "default", "examples", "$schema"}


def parse_strict_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content, so the text is wrapped in an array with its own hash as an end sentinel.
    """
    sentinel = sha2(text, 256)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return when(
        try_variant_get(wrapped, "$[1]", "string") == sentinel,
        try_variant_get(wrapped, "$[0]", "variant"),
    )


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as ``keyword:path`` strings. A missing value has no violations.

    Raises ``ValueError`` if the schema uses an unsupported keyword, so that no constraint is silently skipped.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"the schema at {path} uses unsupported keywords: {', '.join(sorted(unsupported))}"
        )
    checks = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks[f"type:{path}"] = ~any_of(
            _has_type(value, type_name) for type_name in allowed_types
        )
    if "enum" in schema:
        allowed_values = (
            to_json(parse_json(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        )
        checks[f"enum:{path}"] = ~to_json(value).isin(*allowed_values)
    if "minimum" in schema:
        checks[f"minimum:{path}"] = _as_number(value) < schema["minimum"]
    if "maximum" in schema:
        checks[f"maximum:{path}"] = _as_number(value) > schema["maximum"]

    violations = [get_failed_check_names(checks)]
    if schema.keys() & _OBJECT_KEYWORDS:
        wrapped_fields = array(try_variant_get(value, "$", "map<string, variant>"))
        violations.append(
            _flat_map(
                wrapped_fields,
                lambda fields: _find_property_violations(fields, schema, path),
            )
        )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        violations.append(
            _flat_map(
                items,
                lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
            )
        )
    return concat(*violations)


def get_failed_check_names(checks: Mapping[str, Column]) -> Column:
    """Return an array with the name of each check whose failure condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items())).cast(
            "array<string>"
        )
    )


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (_as_number(value) % 1 == 0)
    return schema_of_variant(value).rlike(_TYPE_PATTERNS[type_name])


def _as_number(value: Column) -> Column:
    return when(_has_type(value, "number"), try_variant_get(value, "$", "double"))


def _flat_map(values: Column, map_fn: Callable[[Column], Column]) -> Column:
    return coalesce(flatten(transform(values, map_fn)), array())


def _find_property_violations(fields: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)
    additional_values = map_values(
        map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    checks = {
        f"required:{path}.{name}": ~map_contains_key(fields, name)
        for name in schema.get("required", [])
    }
    if additional_properties is False:
        checks[f"additionalProperties:{path}"] = size(additional_values) > 0
    nested_violations = [
        find_schema_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if isinstance(additional_properties, Mapping):
        nested_violations.append(
            _flat_map(
                additional_values,
                lambda value: find_schema_violations(
                    value, additional_properties, f"{path}.*"
                ),
            )
        )
    return concat(get_failed_check_names(checks), *nested_violations)
