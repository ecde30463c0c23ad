"""Read and write the bronze layer.

Documents can be stored in two formats, both read through the same interface:

* *Bundles*, written by this package: JSON Lines files under ``year=YYYY/month=MM/day=DD/first_page=N``. The lines hold
  the documents for page N, N + 1 and so on, with an empty line for each missing page. Bundling avoids both many small
  files and a single oversized one. Bundles are written as text, hence ``part-*.txt``, because the JSON writer would
  re-encode the pages.
* *Single documents* from other tools: compact or indented ``*.json`` files at any depth, e.g. ``YYYY/MM/DD/raw.json``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType

from quotelake.functions.instants import day_path
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import empty_frame
from quotelake.schemas import BRONZE_DOCUMENTS, build_schema
from quotelake.sources import filesystem
from quotelake.sources.dataset import MAX_BATCH_BYTES
from quotelake.sources.partitioned_table import PartitionedTable

# A full page is about 200 kB.
PAGES_PER_BUNDLE = 100

_DATE_COLUMNS = ["year", "month", "day"]
_PARTITION_COLUMNS = [*_DATE_COLUMNS, "first_page"]
_BUNDLE_SCHEMA = build_schema(
    **dict.fromkeys(["content", *_DATE_COLUMNS], StringType()), first_page=LongType()
)
_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def build_envelope() -> Column:
    """Wrap a page's response body in a single-line ``{ingestion_time, data}`` JSON envelope.

    The body is embedded as text to preserve field order, JSON types and number formatting. Replacing line breaks with
    spaces is safe because valid JSON only allows them between tokens.
    """
    header = F.to_json(
        F.struct(F.col("requested_at").alias("ingestion_time")), _ISO_UTC_OPTIONS
    )
    data = F.replace(
        F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.concat(F.rtrim(header, F.lit("}")), F.lit(',"data":'), data, F.lit("}"))


def extract_page_number() -> Column:
    """Extract the page number from the ``object_name`` of a bundled document."""
    return F.regexp_extract("object_name", r"/page-(-?\d+)\z", 1).try_cast("int")


@dataclass(frozen=True)
class BronzeLake:
    """Reader and writer for the bronze documents under ``root``."""

    spark: SparkSession
    root: str

    def land(self, pages: DataFrame) -> None:
        """Upsert the latest usable pages of a single currency, keyed by day and page. The newer document is kept."""
        date_parts = F.split(day_path("request_date"), "/")
        date_cols = [date_parts[i].alias(name) for i, name in enumerate(_DATE_COLUMNS)]
        line_index = F.pmod(
            F.col("page").cast("long") - 1, F.lit(PAGES_PER_BUNDLE)
        ).cast("int")
        position_cols = (F.col("page").cast("long") - line_index).alias(
            "first_page"
        ), line_index.alias("line")
        bundles = _bundle_lines(
            pages.select(build_envelope().alias("content"), *date_cols, *position_cols)
        )
        table = PartitionedTable(
            self.spark, self.root, _BUNDLE_SCHEMA, _PARTITION_COLUMNS, "text"
        )
        table.merge(bundles, _upsert_pages, rebalance=False)

    def read(self) -> DataFrame:
        """Read all documents as rows of ``object_name``, ``last_modified`` and ``content``."""
        if not filesystem.exists(self.spark, self.root):
            return empty_frame(self.spark, BRONZE_DOCUMENTS)
        return self._documents(lambda: self.spark.read)

    def stream(self) -> DataFrame:
        """Return a deduplicated stream of documents. A page re-ingested with different content counts as new.

        Upserting a page rewrites its bundle, so the bundle's other pages reappear in a new file. The stream
        deduplicates them on a digest of name and content, and keeps only those 32 bytes per document as state.
        """
        digest = F.unhex(F.sha2(F.concat_ws("\n", "object_name", "content"), 256))
        return (
            self.stream_with_repeats()
            .withColumn("digest", digest)
            .dropDuplicates(["digest"])
            .drop("digest")
        )

    def stream_with_repeats(self) -> DataFrame:
        """Stream the documents in every new file, without state or a shuffle. Consumers must handle duplicates."""
        return self._documents(
            lambda: self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        )

    def _documents(
        self, reader_factory: Callable[[], DataFrameReader | DataStreamReader]
    ) -> DataFrame:
        def read_files(pattern: str) -> DataFrame:
            files = reader_factory().text(
                self.root,
                wholetext=True,
                pathGlobFilter=pattern,
                recursiveFileLookup=True,
            )
            last_modified = F.col("_metadata.file_modification_time")
            return files.select(relative_path, last_modified, "value").toDF(
                *BRONZE_DOCUMENTS.names
            )

        uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        relative_path = F.substr(
            uri,
            F.lit(len(filesystem.qualify_path(self.spark, self.root).rstrip("/")) + 2),
        )
        # Name bundled documents by day and page so that their sort order is stable across file rewrites.
        date_prefix = F.regexp_replace(
            "object_name", r"\b(?:year|month|day)=|(?:first_page=.*|[^/]*)\z", ""
        )
        first_page = F.regexp_extract(
            "object_name", r"/first_page=(-?\d+)/", 1
        ).try_cast("long")
        # Version 0.1 bundles are stored directly in the day partition and include the page number in each document.
        legacy_page = F.regexp_extract(
            F.left("content", F.lit(80)), r'"page":(-?\d+),', 1
        ).try_cast("long")
        name = F.format_string(
            "%spage-%010d",
            date_prefix,
            F.coalesce(first_page + F.col("line"), legacy_page),
        )
        bundled_docs = (
            _explode_bundles(read_files("part-*.txt*"))
            .withColumn("object_name", name)
            .drop("line")
        )
        return read_files("*.json").unionByName(bundled_docs)


def _explode_bundles(bundles: DataFrame) -> DataFrame:
    cols = [name for name in bundles.columns if name != "content"]
    return bundles.select(
        *cols, F.posexplode(F.split("content", "\n")).alias("line", "content")
    ).where("content != ''")


def _bundle_lines(lines: DataFrame) -> DataFrame:
    line_map = F.map_from_entries(F.collect_list(F.struct("line", "content")))
    # Each bundle creates a file, so full parallelism pays off even for small data volumes.
    num_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bundles = (
        lines.repartition(num_tasks, *_PARTITION_COLUMNS)
        .groupBy(_PARTITION_COLUMNS)
        .agg(line_map.alias("lines"))
    )
    line_indices = F.sequence(F.lit(0), F.array_max(F.map_keys("lines")))
    content = F.array_join(
        F.transform(line_indices, lambda index: F.col("lines")[index]),
        "\n",
        null_replacement="",
    )
    return bundles.select(content.alias("content"), *_PARTITION_COLUMNS)


def _upsert_pages(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    bundles = stored.withColumn("arriving", F.lit(False)).unionByName(
        arriving.withColumn("arriving", F.lit(True))
    )
    # Each document starts with its ingestion time, in a format that sorts lexicographically.
    lines = _explode_bundles(bundles).withColumn(
        "ingested", F.substring_index("content", ",", 1)
    )
    return _bundle_lines(
        keep_last(
            lines, [*_PARTITION_COLUMNS, "line"], ["ingested", "arriving"], ["content"]
        )
    )
