"""Read and write the mention graph as JSON objects keyed by drug code.

Each part of the graph is written as one line, so that tasks can write and read in parallel::

    {"B01XY": {"drug_position": 1, "offset": 0, "pubmed": [...], "clinical_trials": [...]}}

Each list entry contains ``id``, ``title``, ``date`` and ``journal``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from rxlattice.operators.graph import build_graph, graph_edges
from rxlattice.schemas import PUBLICATION_SCHEMA, SOURCES
from rxlattice.scratch import materialize
from rxlattice.sources import filesystem, outputs

_LIST_FIELDS_SCHEMA = ", ".join(
    f"{source} ARRAY<STRUCT<{PUBLICATION_SCHEMA}>>" for source in SOURCES
)
_OBJECT_SCHEMA = (
    f"MAP<STRING, STRUCT<drug_position BIGINT, offset BIGINT, {_LIST_FIELDS_SCHEMA}>>"
)

# Patterns that identify a file by its prefix, as a native graph or a graph from any tool.
_CODE_KEY_PATTERN = r'\s*"(?:[^"\\]|\\.)*"\s*:\s*\{\s*'
_NATIVE_GRAPH_PREFIX_PATTERN = re.compile(rf'\{{{_CODE_KEY_PATTERN}"drug_position":')
_ANY_GRAPH_PREFIX_PATTERN = re.compile(
    rf'\s*\{{(?:{_CODE_KEY_PATTERN}\}}\s*,?)*(?:{_CODE_KEY_PATTERN}"(?:drug_position|{"|".join(SOURCES)})"|\s*\}}\s*\Z)'
)
_PREFIX_BYTES = 2**16

_COMPLETE_OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*$"


def write_graph(
    graph: DataFrame, path: str, *, overwrite: bool = True, compact: bool = False
) -> bool:
    """Write a graph as JSON Lines with non-ASCII text unescaped, and return whether it was written.

    ``compact`` omits empty lists and null dates; otherwise every key is always present.
    Only an existing graph can be overwritten: other content at ``path`` raises ``FileExistsError``.
    """
    spark = graph.sparkSession
    if outputs.should_skip_write(spark, path, overwrite):
        return False
    if (prefix := _read_file_head(spark, path)) and not _ANY_GRAPH_PREFIX_PATTERN.match(
        prefix
    ):
        raise FileExistsError(f"{path} holds something other than a graph")
    if compact:
        graph = graph.withColumns(
            {name: when(size(name) > 0, col(name)) for name in SOURCES}
        )
    part_by_code = create_map("atccode", struct("drug_position", "offset", *SOURCES))
    line = to_json(
        part_by_code, {"ignoreNullFields": str(compact), "dateFormat": "yyyy-MM-dd"}
    )
    lines = graph.sortWithinPartitions("drug_position", "offset").select(line)
    lines.write.mode(outputs.resolve_save_mode(spark, path)).text(path)
    return True


def read_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored graph with arbitrary drug codes. Missing lists are treated as empty.

    The output of :func:`write_graph` is read without a shuffle. Graphs from other tools are also
    supported, as JSON Lines or as one multiline document per file; their codes and entries are
    numbered by file name and position within the file. Malformed JSON raises an error.
    """
    lines = _read_non_blank_text(spark, path)
    has_success_marker = filesystem.exists(spark, f"{path}/{filesystem.SUCCESS_MARKER}")
    if has_success_marker and _NATIVE_GRAPH_PREFIX_PATTERN.match(
        _read_file_head(spark, path)
    ):
        parts = lines.select(explode(_parse_json_value()).alias("atccode", "part"))
        return parts.select("atccode", "part.*")

    multiline_files = materialize(
        lines.filter(~col("value").rlike(_COMPLETE_OBJECT_PATTERN))
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    join_condition = col("text_place.file_path") == col("file_path")
    json_df = _with_text_position(lines).join(
        multiline_files, join_condition, "left_anti"
    )
    if max_size := multiline_files.agg(F.max("file_size")).first()[0]:
        documents = _read_non_blank_text(spark, path, whole_files=True).filter(
            col("_metadata.file_size") <= max_size
        )
        json_df = json_df.union(
            _with_text_position(documents).join(
                multiline_files, join_condition, "left_semi"
            )
        )
    return _reindex_graph(json_df)


def _read_file_head(spark: SparkSession, path: str) -> str:
    """Read the start of a file, or of the first non-empty part file in a directory."""
    if filesystem.file_size(spark, path) is not None:
        return filesystem.read_text(spark, path, _PREFIX_BYTES)
    part_files = (
        name for name in filesystem.list_names(spark, path) if name.startswith("part-")
    )
    prefixes = (
        filesystem.read_text(spark, f"{path}/{name}", _PREFIX_BYTES)
        for name in part_files
    )
    return next(filter(None, prefixes), "")


def _read_non_blank_text(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    value = col("value")
    is_non_blank = value.startswith("{") | value.rlike(r"\S")
    return spark.read.text(path, wholetext=whole_files).filter(is_non_blank)


def _parse_json_value() -> Column:
    return from_json("value", _OBJECT_SCHEMA, {"mode": "FAILFAST"})


def _with_text_position(text_df: DataFrame) -> DataFrame:
    row_id = monotonically_increasing_id().alias("serial")
    position = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    return text_df.select("value", position.alias("text_place"))


def _reindex_graph(json_df: DataFrame) -> DataFrame:
    exploded_df = json_df.select(
        "text_place", posexplode(_parse_json_value()).alias("key_no", "atccode", "part")
    )
    sort_key = struct("part.drug_position", "part.offset", "text_place", "key_no")
    parts = materialize(
        exploded_df.select(
            "atccode",
            sort_key.alias("drug_position"),
            lit(0).alias("offset"),
            *(f"part.{source}" for source in SOURCES),
        )
    )
    drug_codes = parts.groupBy("atccode").agg(
        F.min("drug_position").alias("drug_position")
    )
    edges = graph_edges(parts).withColumn("place", struct("drug_position", "position"))
    return build_graph(edges, drug_codes, order_by=["place"])
