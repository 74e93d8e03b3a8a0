"""Parse raw vendor responses: JSON arrays of records with arbitrarily nested ratios.

Spark's JSON functions either require a fixed depth or lose key order, which is needed to break ties
between keys that differ only in case. Payloads are therefore parsed in Python, in Arrow batches;
all downstream processing uses native Spark functions.
"""

import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_union,
    btrim,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from factorloom.columns import RATIO_NAMES, RATIOS, REPORT_KEY, ratio_name
from factorloom.operators.reports import has_valid_quarter
from factorloom.settings import StudyPeriod
from factorloom.sources.scratch import materialize, new_scratch_path

RECORD_COLUMNS = ("response_id", "record_index", *REPORT_KEY)

_PARSED_SCHEMA = """
    response_id bigint, record_index int, ticker string, fiscal_year int, fiscal_quarter int,
    leaves array<struct<
        ratio_name: string, ratio_value: double, standard_name: string, is_number: boolean
    >>,
    failure string
"""


def parse_responses(
    responses: DataFrame, rename_map: Mapping[str, str] = RATIO_NAMES
) -> DataFrame:
    """Return one row per record with its `leaves`, and one per failed response with its `failure`.

    Each leaf is named after its flattened path, unless `rename_map` has an entry for that path.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARSED_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for response_id, payload in zip(*batch.columns):
                if rows := _parse_response(
                    response_id.as_py(), payload.as_py(), rename_map
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return responses.select("response_id", "payload").mapInArrow(
        parse_batches, _PARSED_SCHEMA
    )


def get_failed_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that are not a valid JSON array, with the failure reason."""
    return parsed.where(col("failure").isNotNull()).select("response_id", "failure")


def explode_ratio_leaves(parsed: DataFrame) -> DataFrame:
    """Explode to one row per record and ratio. Non-numeric leaves have a null value."""
    return parsed.select(*RECORD_COLUMNS, inline("leaves")).drop(
        "standard_name", "is_number"
    )


def pivot_ratio_tables(
    parsed: DataFrame, columns_per_table: int = 500
) -> Iterator[DataFrame]:
    """Pivot to one row per record and one column per distinct ratio name, sorted in byte order.

    Supports any number of names: columns beyond `columns_per_table` overflow into additional tables
    with the same rows. In that case the leaves are partitioned by table in a single pass, so each
    table scans only its own partition. Names are fetched to the driver lazily.
    """
    spark = parsed.sparkSession
    records = _filter_parsed_records(parsed)
    names_df = materialize(
        explode_ratio_leaves(parsed)
        .select("ratio_name")
        .distinct()
        .orderBy("ratio_name")
    )

    def iter_name_batches() -> Iterator[tuple[str, ...]]:
        return batched(
            (name for (name,) in names_df.toLocalIterator()), columns_per_table
        )

    lower_bounds = [names[0] for names in iter_name_batches()]
    if not lower_bounds:
        yield records.select(*RECORD_COLUMNS)
    members_df = _split_leaves_by_table(records, lower_bounds[1:])
    if len(lower_bounds) > 1:
        path = new_scratch_path(spark, "routed-leaves")
        members_df.write.partitionBy("table_no").parquet(path)
        members_df = spark.read.schema(members_df.schema).parquet(path)
    for table_no, names in enumerate(iter_name_batches()):
        yield _expand_json_members(members_df.where(col("table_no") == table_no), names)


def audit_ratio_map(parsed: DataFrame, rename_map: Mapping[str, str]) -> DataFrame:
    """Report the frequency and mapped name of each ratio path. `parsed` must not be renamed yet.

    Returns one row per path in the records or in `rename_map`. `name_coverage` is the fraction of
    records with a numeric value under any path mapped to the standard name. A ratio that the vendor
    has moved to an unmapped path shows up as low coverage plus a frequent path with no standard name.
    """
    mapping = from_json(lit(json.dumps(dict(rename_map))), "map<string, string>")
    numeric_leaves = F.filter("leaves", lambda leaf: leaf.is_number)
    records = _filter_parsed_records(parsed).withColumn(
        "numeric", array_distinct(numeric_leaves.ratio_name)
    )
    # Explode each record's distinct paths, with the numeric ones first.
    paths = posexplode(array_union("numeric", "leaves.ratio_name")).alias(
        "place", "ratio_path"
    )
    is_numeric = col("place") < size("numeric")
    count_exprs = {
        "n_records": count("*"),
        "n_numeric": count_if(is_numeric),
        "n_tickers": count_distinct(when(is_numeric, col("ticker"))),
    }
    path_stats = records.select("ticker", "numeric", paths).groupBy("ratio_path")
    path_stats = path_stats.agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )

    standard_names = array_distinct(transform("numeric", lambda path: mapping[path]))
    name_occurrences = records.select(explode(standard_names).alias("standard_name"))
    n_records = records.agg(count("*")).scalar()
    coverage = (
        parsed.sparkSession.range(1, numPartitions=1)
        .select(explode(mapping).alias("ratio_path", "standard_name"))
        .join(
            name_occurrences.groupBy("standard_name").count(), "standard_name", "left"
        )
        .withColumn("name_coverage", try_divide(zeroifnull("count"), n_records))
    )
    return path_stats.join(coverage, "ratio_path", "full").select(
        "ratio_path",
        "standard_name",
        *[zeroifnull(name).alias(name) for name in count_exprs],
        "name_coverage",
    )


def filter_invalid_records(
    parsed: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Return the records with a missing ticker or an invalid quarter."""
    return (
        _filter_parsed_records(parsed)
        .where(~_is_valid_report(period))
        .select(*RECORD_COLUMNS)
    )


def get_earliest_reports(
    parsed: DataFrame, period: StudyPeriod = StudyPeriod()
) -> DataFrame:
    """Return the standard ratios from the earliest record for each ticker and quarter."""
    ratios = [_standard_ratio_value(name).alias(name) for name in RATIOS]
    earliest = min_by(
        struct("response_id", *ratios), struct("response_id", "record_index")
    )
    reports = (
        parsed.where(_is_valid_report(period))
        .groupBy(*REPORT_KEY)
        .agg(earliest.alias("first"))
    )
    return reports.select(*REPORT_KEY, "first.*")


def _filter_parsed_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("failure").isNull())


def _is_valid_report(period: StudyPeriod) -> Column:
    return col("ticker").isNotNull() & has_valid_quarter(period)


def _split_leaves_by_table(records: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Return one row per record and `table_no`, with that table's leaves as JSON `members`.

    Each record's leaves are sorted by name, with a newline delimiter inserted at each table boundary.
    Serialized JSON contains no raw newlines, so the n-th line belongs to the n-th table.
    Duplicate names are sorted in reverse order because `from_json` keeps the last occurrence.
    """

    def serialize_leaf(leaf: Column, index: Column) -> Column:
        pair = btrim(to_json(create_map(leaf.ratio_name, leaf.ratio_value)), lit("{}"))
        text = concat(pair, lit(",")).alias("text")
        return struct(leaf.ratio_name.alias("ratio"), (-index).alias("tie"), text)

    delimiters_json = json.dumps(
        [{"ratio": name, "tie": -(2**31), "text": "\n"} for name in boundaries]
    )
    delimiters = from_json(
        lit(delimiters_json), "array<struct<ratio: string, tie: int, text: string>>"
    )
    sorted_entries = sort_array(concat(transform("leaves", serialize_leaf), delimiters))
    lines = split(array_join(sorted_entries.text, ""), "\n")
    return records.select(
        *RECORD_COLUMNS, posexplode(lines).alias("table_no", "members")
    )


def _expand_json_members(members_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Expand one table's JSON members into columns, using the hash-based field lookup of `from_json`."""
    reserved_names = {*RECORD_COLUMNS, *names}
    json_schema = StructType([StructField(name, DoubleType()) for name in names])
    output_schema = StructType(
        [
            StructField(_safe_column_name(name, reserved_names), DoubleType())
            for name in names
        ]
    )
    json_object = concat(lit("{"), rtrim("members", lit(",")), lit("}"))
    ratios = from_json(json_object, json_schema).cast(output_schema)
    return members_df.select(*RECORD_COLUMNS, inline(array(ratios)))


def _standard_ratio_value(name: str) -> Column:
    position = array_position("leaves.standard_name", name).cast("int")
    return get("leaves.ratio_value", position - 1)


def _safe_column_name(name: str, reserved_names: set[str]) -> str:
    """Return the ratio name, prefixed if it is empty or collides with one of `RECORD_COLUMNS`."""
    if name and name not in RECORD_COLUMNS:
        return name
    while name in reserved_names:
        name = f"ratio_{name}"
    return name


def _parse_response(
    response_id: int, payload: str | None, rename_map: Mapping[str, str]
) -> list[dict[str, Any]]:
    """Parse one payload. JSON objects are decoded as tuples of pairs to preserve duplicate keys."""
    try:
        items = json.loads(
            payload or "", object_pairs_hook=tuple, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return [
            {
                "response_id": response_id,
                "failure": "invalid JSON" if payload else "empty",
            }
        ]
    if not isinstance(items, list):
        return [{"response_id": response_id, "failure": "not an array"}]
    return [
        {
            "response_id": response_id,
            "record_index": index,
            **_parse_record(item, rename_map),
        }
        for index, item in enumerate(items)
        if isinstance(item, tuple)
    ]


def _parse_record(
    pairs: Sequence[tuple[str, Any]], rename_map: Mapping[str, str]
) -> dict[str, Any]:
    record = dict(reversed(pairs))
    ticker = record.get("ticker")
    ratios = record.get("ratios")
    return {
        "ticker": _sanitize_text(ticker) if isinstance(ticker, str) else None,
        "fiscal_year": _to_int32(record.get("year")),
        "fiscal_quarter": _to_int32(record.get("quarter")),
        "leaves": (
            list(_iter_leaves(ratios, rename_map)) if isinstance(ratios, tuple) else []
        ),
    }


def _iter_leaves(
    ratios: Sequence[tuple[str, Any]], rename_map: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield leaves in document order. Among duplicate keys, only the first can map to a standard ratio."""
    stack, seen = [((), ratios, True)], set()
    while stack:
        path, value, is_first = stack.pop()
        is_first = is_first and path not in seen
        seen.add(path)
        if isinstance(value, tuple):
            stack += [
                ((*path, key.lower()), child, is_first)
                for key, child in reversed(value)
            ]
        else:
            flat_name = ratio_name(path, {})
            standard_name = (
                rename_map.get(flat_name)
                if is_first and tuple(flat_name.split("_")) == path
                else None
            )
            is_number = type(value) in (int, float)
            yield _sanitize_text(rename_map.get(flat_name, flat_name)), _to_float(
                value
            ), standard_name, is_number


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON value")


def _sanitize_text(value: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return value.encode(errors="replace").decode()


def _to_int32(value: Any) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def _to_float(value: Any) -> float | None:
    is_number = type(value) in (int, float) and abs(value) <= sys.float_info.max
    return float(value) if is_number else None
