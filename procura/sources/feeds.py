"""Feed definitions and raw-file readers.

A feed is described by a name, the record type it carries, the format it
arrived in, a priority (lower wins survivorship ties) and a mapping from the
canonical columns to the feed's own column names.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schema import CANONICAL_COLUMNS, FEED_FORMATS, RECORD_TYPES, TRANSACTION_RECORD_TYPE

DEFAULT_PRIORITY = 99


@dataclass(frozen=True)
class FeedSpec:
    source_name: str
    record_type: str
    file_format: str
    source_priority: int = DEFAULT_PRIORITY
    column_mapping: dict = field(default_factory=dict)  # canonical -> raw column

    def __post_init__(self):
        unknown = set(self.column_mapping) - set(CANONICAL_COLUMNS)
        if unknown:
            raise ValueError(f"feed {self.source_name}: unknown canonical columns {sorted(unknown)}")

    @property
    def format_name(self) -> str:
        return check_format(self.file_format)

    @classmethod
    def from_dict(cls, d: dict) -> "FeedSpec":
        mapping = d.get("column_mapping") or {}
        if isinstance(mapping, (list, tuple)):
            mapping = {m["canonical_column"]: m["raw_column"] for m in mapping}
        return cls(
            source_name=d["source_name"],
            record_type=d.get("record_type") or "supplier_profile",
            file_format=d.get("file_format") or "csv",
            source_priority=DEFAULT_PRIORITY if d.get("source_priority") is None else int(d["source_priority"]),
            column_mapping=dict(mapping),
        )


def check_format(file_format: str) -> str:
    """Lower-cased format name; an unknown format raises ValueError."""
    name = (file_format or "").strip().lower()
    if name not in FEED_FORMATS:
        raise ValueError(f"unsupported feed format: {file_format!r} (expected one of {FEED_FORMATS})")
    return name


def collect_config(df: DataFrame) -> list:
    """The rows of a configuration table (one per feed or rule) as dicts."""
    return [r.asDict(recursive=True) for r in df.collect()]


def feed_specs(feed_sources: DataFrame) -> list[FeedSpec]:
    """Feed definitions from a feed_sources table, in priority then name order."""
    specs = [FeedSpec.from_dict(r) for r in collect_config(feed_sources)]
    return sorted(specs, key=lambda s: (s.source_priority, s.source_name))


def required_columns(record_type: str) -> list[str]:
    """The canonical columns that a feed of this record type has to map: what resolution and the marts need."""
    if record_type == TRANSACTION_RECORD_TYPE:
        return ["supplier_name", "po_id", "quantity", "negotiated_price"]
    return ["supplier_name", "email", "phone"]


def mapping_problems(specs: list[FeedSpec], feeds: Mapping[str, DataFrame]) -> list[str]:
    """All that is wrong with the declared feeds before any is landed: formats, record types, and required
    columns that aren't mapped or didn't arrive. Looks at column names only, case-sensitively."""
    problems = [] if specs else ["no feeds configured"]
    for s in specs:
        if s.record_type not in RECORD_TYPES:
            problems.append(f"{s.source_name}: unknown record type {s.record_type!r}")
        if s.source_name not in feeds:
            problems.append(f"{s.source_name}: nothing has arrived")
            continue
        arrived = feeds[s.source_name].columns
        for c in required_columns(s.record_type):
            raw = s.column_mapping.get(c)
            if raw is None:
                problems.append(f"{s.source_name}: {c} is not mapped")
            elif raw not in arrived:
                problems.append(f"{s.source_name}: {c} is mapped to {raw}, which has not arrived")
    return problems


#: How CSV files are written and read: quotes are doubled, text may hold line breaks, an empty field is NULL
#: and a quoted empty one is empty text. The NULL marker of the reader is a character that no text file holds.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}
CSV_READ_OPTIONS = CSV_OPTIONS | {"multiLine": True, "nullValue": "\x00", "emptyValue": ""}


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files of one feed, columns matched by name: files may order them differently or lack some."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:  # one look at the first line of each file
        headers = list(pool.map(lambda file: tuple(reader.csv(unquote(file)).columns), files))
    alike: dict[tuple, list] = {}
    for file, header in zip(files, headers):
        alike.setdefault(header, []).append(unquote(file))
    frames = [reader.schema(StructType([StructField(c, StringType()) for c in header])).csv(paths)
              .select("*", "_metadata.file_path", "_metadata.file_modification_time") for header, paths in alike.items() if header]
    if not frames:
        raise ValueError(f"no CSV file with a header in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_feed_files(spark: SparkSession, path: str, file_format: str, schema=None) -> DataFrame:
    """The raw files of one feed, in a file or folder, with their lineage: src_file and landed_at.

    CSV is read with a header and every column as text; an empty field is NULL, a quoted empty one is empty
    text. JSON lines infer their types unless a schema is given. Files that carry src_file and landed_at (an ISO
    time) keep them; otherwise the file's name and modification time are used.
    """
    if check_format(file_format) == "csv":
        df = _read_csv(spark, path)
    else:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.json(path).select("*", "_metadata.file_path", "_metadata.file_modification_time")
    name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    landed = F.col("file_modification_time")
    return df.withColumns({
        "src_file": F.coalesce("src_file", name) if "src_file" in df.columns else name,
        "landed_at": F.coalesce(F.col("landed_at").try_cast("timestamp"), landed) if "landed_at" in df.columns else landed,
    }).drop("file_path", "file_modification_time")


def safe_name(name: str) -> str:
    """A feed name usable as a table folder name."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", name or ""):
        raise ValueError(f"feed name {name!r} cannot name a table")
    return name
