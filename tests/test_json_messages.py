"""The malformed message bodies in this file are synthetic test data."""

import json
import random
from collections import Counter
import time
from decimal import Decimal

from remanso.operators.json_messages import (
    parse_messages,
    detect_schema_drift,
    extract_string_fields,
)
from tests.support import assert_rows, at, make_df, collect_rows


def messages(spark, bodies):
    return make_df(spark, "number int, corpo string", list(enumerate(bodies)))


def get_parse_statuses(spark, bodies):
    parsed = collect_rows(parse_messages(messages(spark, bodies)), "number", "status")
    return {bodies[i]: status for i, status in parsed}


def test_converts_quoted_and_unquoted_fields(spark):
    body = """{"extra": {"quantidade": "x"}, "evento_\\u0069d": "9223372036854775807", "cliente_id": null,
        "categoria": " 12: \\"a\\" ", "quantidade": -2,
        "valor_total": 9999999999999999.98500000000000000000000000000001,
        "data_venda": "2025-03-09T21:00:01-03:00"}"""
    expected_sale = (
        2**63 - 1,
        None,
        None,
        ' 12: "a" ',
        -2,
        Decimal("9999999999999999.99"),
        at(1),
    )
    assert_rows(
        parse_messages(messages(spark, [body])), [(0, "ok", *expected_sale, "", None)]
    )


def test_rejects_message_with_invalid_field(spark):
    invalid_fields = [
        '"quantidade": 2.0',
        '"quantidade": 2147483648',
        '"quantidade": true',
        '"quantidade": " 2"',
        '"valor_total": 1e3',
        '"valor_total": ""',
        '"valor_total": [1]',
        '"categoria": 12',
        '"categoria": {}',
        '"data_venda": 1741600000',
    ]
    bodies = [f'{{"evento_id": 1, {field}}}' for field in invalid_fields]
    assert_rows(
        parse_messages(messages(spark, bodies)),
        [
            (i, "bad_field", *[None] * 7, invalid_fields[i].split('"')[1], body)
            for i, body in enumerate(bodies)
        ],
    )


def test_body_must_be_a_single_strict_json_object(spark):
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"end":""}]}',
        "{'a':1}",
        '{"a":NaN}',
        "{1:2}",
    ]
    invalid += [
        '{"a":01}',
        '{"a":1,}',
        '{"a":"x\\12}',
        '{"a":"line\nbreak"}',
        '{"a":1}]',
        '"{}"',
        '{"a":+1}',
    ]
    valid = [
        "{}",
        " \n{ }\t",
        '{"Evento_id": "x"}',
        '{"a":' + "9" * 2_000 + "}",
        '{"a":"' + '\\"' * 50_000 + '"}',
    ]
    assert get_parse_statuses(spark, invalid + valid) == dict.fromkeys(
        invalid, "not_object"
    ) | dict.fromkeys(valid, "ok")


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_constant=reject_constant,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def generate_mutated_documents(count):
    rng = random.Random(1)
    values = [
        0,
        -1.5,
        1e30,
        "",
        ":",
        "1:",
        'q"\\',
        "{",
        "true",
        True,
        None,
        [],
        [1, "]"],
        {"a": {"b": 2}},
    ]
    for _ in range(count):
        text = json.dumps(
            {
                name: rng.choice(values)
                for name in rng.sample(["a", "b", ":", "é", "1", ""], 3)
            }
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(['"', "\\", "", "", *"{}[],: 01-.e"])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        yield text


def test_parsing_of_mutated_documents_matches_strict_parser(spark):
    bodies = list(generate_mutated_documents(20_000))
    objects = {
        i: obj for i, obj in enumerate(map(strict_object, bodies)) if obj is not None
    }
    expected_strings = [
        (i, obj["a"] if isinstance(obj.get("a"), str) else None)
        for i, obj in objects.items()
    ]
    assert_rows(extract_string_fields(messages(spark, bodies), ["a"]), expected_strings)

    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected_counts = Counter(
        (name, json_types.get(type(value), "null"))
        for obj in objects.values()
        for name, value in obj.items()
    )
    queue_df = make_df(
        spark,
        "produtor string, recebido_em timestamp, corpo string",
        [{"corpo": body} for body in bodies],
    )
    drift_rows = collect_rows(
        detect_schema_drift(queue_df), "field_name", "json_type", "deliveries"
    )
    assert {
        (name, json_type): count for name, json_type, count in drift_rows
    } == expected_counts


def test_filter_does_not_reparse_body(spark):
    filtered_df = parse_messages(
        spark.range(1).selectExpr("string(id) AS corpo")
    ).filter("data_venda IS NOT NULL")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )


def test_long_unterminated_string_with_escaped_quotes_is_rejected_quickly(spark):
    messages_df = make_df(
        spark, "corpo string", [('{"observacao":"' + '\\"a' * 350_000,)]
    )
    start_time = time.monotonic()
    assert parse_messages(messages_df).first().status == "not_object"
    assert time.monotonic() - start_time < 30
