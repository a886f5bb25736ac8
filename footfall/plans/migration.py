"""Migrate element lists that earlier loads stored in Python ``repr`` format to JSON, so reports can parse them."""

import ast
import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from footfall.functions import json_text
from footfall.operators.upsert import upsert
from footfall.schemas import EVENT_KEY, EVENT_TIME, USER_ID, required
from footfall.scratch import materialize
from footfall.sources.tables import Layout
from footfall.sources.warehouse import Warehouse

UNREADABLE_ELEMENTS = Layout(
    "unreadable_elements",
    StructType([USER_ID, EVENT_TIME, required("elements", StringType())]),
    key=EVENT_KEY,
)

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>'(?:[^'\\\n]++|\\.)*+'|"(?:[^"\\\n]++|\\.)*+")"""
    r"|(?P<integer>-?[0-9]++(?![.eE]))|(?P<fraction>-?[0-9][0-9.eE+-]*+)"
    r"|(?P<word>True|False|None)|(?P<layout>[][{}:,\s]++)|(?s:.)"
)
_PYTHON_TO_JSON_LITERALS = {"True": "true", "False": "false", "None": "null"}


def python_list_to_json(text: Column) -> Column:
    """Convert the ``repr`` of a single Python list to a JSON string. Return null for any other input.

    Tokens are converted one at a time and the result must be strict JSON. No code is executed, numbers keep
    their exact digits, and long or deeply nested input can't overflow the stack.
    """

    def convert_token(token: re.Match) -> str:
        token_type = token.lastgroup
        if (
            token_type is None
            or token_type == "fraction"
            and not math.isfinite(float(token[0]))
        ):
            raise ValueError(token[0])
        return (
            json.dumps(ast.literal_eval(token[0]))
            if token_type == "string"
            else _PYTHON_TO_JSON_LITERALS.get(token[0], token[0])
        )

    def convert_list(list_repr: str) -> str | None:
        try:
            return (
                _TOKEN_PATTERN.sub(convert_token, list_repr)
                if list_repr.lstrip().startswith("[")
                else None
            )
        except (ValueError, SyntaxError):
            return None

    def convert_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [convert_list(list_repr or "") for list_repr in batch.to_pylist()],
            pa.string(),
        )

    return json_text.null_unless(
        F.arrow_udf(convert_batch, "string")(text), json_text.is_strict_json
    )


def migrate_elements(warehouse: Warehouse) -> DataFrame:
    """Convert the stored lists atomically, and return the key and ``status`` of every value that wasn't JSON.

    The status is 'converted' or 'unreadable'. Unreadable values are left unchanged and recorded in the
    ``unreadable_elements`` table. ``dl_updated_at`` is preserved, and only files with a converted row are rewritten.
    """
    events = warehouse.events
    elements = F.col("elements")
    events.restore()
    non_json_rows = events.rows().filter(
        elements.isNotNull() & ~json_text.is_strict_json(elements)
    )
    results = materialize(
        non_json_rows.withColumn("as_json", python_list_to_json(elements)), "migration"
    )
    warehouse.table(UNREADABLE_ELEMENTS).replace(results.filter("as_json IS NULL"))
    upsert(
        events,
        results.filter("as_json IS NOT NULL").withColumn("elements", F.col("as_json")),
    )
    return results.selectExpr(
        *EVENT_KEY, "IF(as_json IS NULL, 'unreadable', 'converted') AS status"
    )


def run_elements_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of an extract's event table, and return each event's status and a summary of its elements."""
    warehouse = Warehouse.from_extract(spark, data_dir, "event_data")
    elements = F.col("elements")
    statuses = migrate_elements(warehouse)
    # Marking prefixes strings, including keys, with a space to distinguish them from numbers and nested values.
    members = json_text.parse_strict(json_text.mark_scalars(elements), "array<string>")
    first_member = F.get("members", 0)
    text = json_text.get_last_value(
        json_text.parse_strict(
            F.when(first_member.startswith("{"), first_member),
            json_text.JSON_OBJECT_SCHEMA,
        ),
        " text",
    )
    events = warehouse.events.rows().join(statuses, list(EVENT_KEY), "left")
    parsed = events.withColumn(
        "members", F.when(json_text.is_strict_json(elements), members)
    ).withColumn("text", text)
    return parsed.selectExpr(
        *EVENT_KEY,
        "coalesce(status, IF(elements IS NULL, 'missing', 'json')) AS status",
        "elements",
        "array_size(members) AS element_count",
        "IF(startswith(text, ' '), substr(text, 2), NULL) AS first_text",
        "dl_updated_at",
    )
