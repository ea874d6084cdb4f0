"""Load raw response payloads, validate them, and parse them into rows for each feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voltframe.functions.literals import literal_list
from voltframe.sources import formats
from voltframe.sources.landed_archives import SPLIT_BYTES, stream_documents
from voltframe.sources.members import parse_bodies, unpack_bodies
from voltframe.sources.tables import SCHEMAS
from voltframe.workspace import materialize

XML_SOURCES = ("prices", "storage", "outages")
GAS_BAR_SCHEMA = {"Date": "date", "Close": "double"}

# Identify a parsed row's source payload. Together with its `position` in the body, they break ties between versions.
LINEAGE_COLUMNS = ("payload_id", "fetched_at")

_IS_DELIVERED = "status = 200 AND length(content) > 0"


@dataclass(frozen=True)
class Feed:
    """Parsing configuration for the payloads of one or more sources.

    Attributes:
        sources: Values of `payloads.source`.
        reading: A parse expression from `formats`, built with the feed's declared schema.
        flatten: Flattens validated payloads into rows. `body` is null unless the verdict is 'ok'.
        xml_schema: The declared schema, if the feed's bodies are XML.
    """

    sources: Sequence[str]
    reading: str
    flatten: Callable[..., DataFrame]
    xml_schema: str | None = None

    @classmethod
    def of_xml(
        cls, source: str, schema: str, flatten: Callable[..., DataFrame]
    ) -> Feed:
        """Create an XML feed whose `body` is an array of the payload's documents, each parsed with the schema."""
        return cls([source], formats.xml_parse_expr(source), flatten, schema)

    def own(self, payloads: DataFrame) -> DataFrame:
        """Filter payloads to this feed's sources."""
        return payloads.where(_source_filter(self.sources))

    def screen(self, payloads: DataFrame) -> DataFrame:
        """Validate this feed's payloads, parsing each once; see the module-level `screen`."""
        return screen(
            _with_parsed_xml(
                _repartition_for_parsing(self.own(payloads)), _get_xml_schemas(self)
            ),
            self.reading,
        )

    def read(self, payloads: DataFrame, fail_fast: bool = False) -> DataFrame:
        """Parse this feed's valid payloads into rows. With `fail_fast`, a corrupt body fails the job."""
        validated = self.screen(payloads)
        if fail_fast:
            validated = validated.where(
                "assert_true(verdict != 'corrupt', 'corrupt payload ' || payload_id) IS NULL"
            )
        return self.flatten(validated)

    def read_landed(
        self, spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
    ) -> DataFrame:
        """Read an XML feed's rows from landed files. Documents are parsed one at a time, so archives can be any size."""
        documents = landed_documents(spark, folder, self.sources, split_bytes).where(
            "left(content, 2) != binary('PK')"
        )
        validated = materialize(
            screen(_with_parsed_xml(documents, _get_xml_schemas(self)), self.reading),
            "documents",
        )
        return self.flatten(
            validated.join(
                validated.where("verdict = 'no_data'"), "payload_id", "left_anti"
            )
        )


def screen(payloads: DataFrame, parse_expr: str) -> DataFrame:
    """Validate payloads, adding `verdict`, `reason` and `body`.

    Valid payloads keep their parsed body; rejected ones keep their raw content.

    The parse expression is wrapped in a generator to block predicate pushdown. As a plain column it would be inlined
    into every filter on the verdict, and each copy would parse the body again.
    """
    verdict = (
        "CASE WHEN status IS DISTINCT FROM 200 THEN 'failed' WHEN coalesce(length(content), 0) = 0 THEN 'empty'"
        " ELSE coalesce(problem, 'ok') END"
    )
    return payloads.selectExpr(
        "*", f"inline(array(IF({_IS_DELIVERED}, {parse_expr}, NULL)))"
    ).selectExpr(
        *(column for column in SCHEMAS["payloads"] if column != "content"),
        f"IF({verdict} = 'ok', NULL, content) AS content",
        f"{verdict} AS verdict",
        "IF(problem = 'no_data', reason, NULL) AS reason",
        "IF(problem IS NULL, body, NULL) AS body",
    )


def get_rejected_payloads(validated: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their raw content, verdict and reason."""
    return validated.where("verdict != 'ok'").drop("body")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Validate payloads from all sources in one pass, checking only their format. Unknown sources default to JSON."""
    placeholder_schema = "unused string"
    parsers_by_format = {
        "xml": (
            _source_filter(XML_SOURCES),
            formats.reading("xml.problem", "0", "xml.reason"),
        ),
        "csv": ("source = 'gas'", formats.csv_parse_expr(GAS_BAR_SCHEMA)),
        "json": (
            f"NOT {_source_filter([*XML_SOURCES, 'gas'])}",
            formats.json_parse_expr(placeholder_schema),
        ),
    }
    parsed = _with_parsed_xml(
        _repartition_for_parsing(payloads),
        dict.fromkeys(XML_SOURCES, placeholder_schema),
    )
    return screen(parsed, formats.conditional_parse_expr(parsers_by_format)).drop(
        "body"
    )


def validate_feeds(payloads: DataFrame, feeds: Mapping[str, Feed]) -> DataFrame:
    """Validate the payloads of several named feeds in one pass. Use `select_feed` to extract each feed's result."""
    sources = [source for feed in feeds.values() for source in feed.sources]
    parsed = _with_parsed_xml(
        _repartition_for_parsing(payloads.where(_source_filter(sources))),
        _get_xml_schemas(*feeds.values()),
    )
    parsers_by_feed = {
        name: (_source_filter(feed.sources), feed.reading)
        for name, feed in feeds.items()
    }
    return screen(parsed, formats.conditional_parse_expr(parsers_by_feed))


def select_feed(validated: DataFrame, name: str, feed: Feed) -> DataFrame:
    """Select one feed from the output of `validate_feeds`, as if it had been validated on its own."""
    return feed.own(validated).selectExpr("* EXCEPT (body)", f"body.{name} AS body")


def extract_xml_documents(payloads: DataFrame) -> DataFrame:
    """Return one row per XML document, with `member_no` in archive order, `member_name` and the uncompressed `bytes`."""
    return unpack_bodies(
        _repartition_for_parsing(
            payloads.where(f"{_source_filter(XML_SOURCES)} AND {_IS_DELIVERED}")
        )
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files laid out as SOURCE/SERIES/NAME into the `payloads` table schema.

    Each file is treated as a successful response fetched at its modification time, and its ID is a hash of those three
    path parts. Exchange responses have their request parameters as a file name prefix, e.g. 2025-11-05_SEK.json.
    """
    return _files_to_payloads(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(folder))
    )


def landed_documents(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str] = XML_SOURCES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Like `read_landed_files`, but return one row per XML document, including its `member_no` and `member_name`."""
    return _files_to_payloads(
        stream_documents(spark, folder, sources, split_bytes),
        "member_no",
        "member_name",
    )


def _files_to_payloads(files: DataFrame, *extra_columns: str) -> DataFrame:
    request_pattern = r"r'^(\d{4}-\d\d-\d\d)_([A-Z]{3})'"
    return files.selectExpr("*", "slice(split(path, '/'), -3, 3) AS parts").selectExpr(
        "xxhash64(parts) AS payload_id",
        "parts[0] AS source",
        "parts[1] AS series",
        f"try_cast(regexp_extract(parts[2], {request_pattern}, 1) AS DATE) AS delivery_date",
        f"nullif(regexp_extract(parts[2], {request_pattern}, 2), '') AS currency",
        "200 AS status",
        "modificationTime AS fetched_at",
        "content",
        *extra_columns,
    )


def _source_filter(sources: Sequence[str]) -> str:
    return f"source IN ({literal_list(sources)})"


def _get_xml_schemas(*feeds: Feed) -> dict[str, str]:
    return {
        source: feed.xml_schema
        for feed in feeds
        if feed.xml_schema
        for source in feed.sources
    }


def _with_parsed_xml(payloads: DataFrame, schemas: Mapping[str, str]) -> DataFrame:
    """Add the `xml` column that `formats.xml_parse_expr` expects, given the schema of each XML source."""
    if not schemas:
        return payloads
    content_expr = (
        f"IF({_source_filter(list(schemas))} AND {_IS_DELIVERED}, content, NULL)"
    )
    return payloads.withColumn("xml", parse_bodies(content_expr, "source", schemas))


def _repartition_for_parsing(payloads: DataFrame) -> DataFrame:
    """Repartition payloads that come from fewer files than there are cores, as parsing costs far more than reading.

    Larger inputs and streams keep their partitioning, which avoids shuffling the bodies.
    """
    num_cores = payloads.sparkSession.sparkContext.defaultParallelism
    # DataFrame.inputFiles would make one JVM call per file name.
    if payloads.isStreaming or len(payloads._jdf.inputFiles()) >= num_cores:
        return payloads
    return payloads.repartition(num_cores, "payload_id")
