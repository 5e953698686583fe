"""Output configuration for trace jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession

from tracekiln.formats import CSV, FORMATS
from tracekiln.options import Sites, require_choice, require_sites
from tracekiln.sinks.files import write_records
from tracekiln.sinks.quarantine import Quarantine
from tracekiln.sinks.records import Records
from tracekiln.sources.tables import literal_table
from tracekiln.storage.files import Location, join
from tracekiln.storage.staging import staged
from tracekiln.storage.workspace import create_scratch_dir

# Counts stored with a release: events matched to an instance, and the subset that never finished.
EXTRACTION_COUNTS = ("matched", "skipped")


class Trace(Protocol):
    """A computed instance or machine trace."""

    trace_type: ClassVar[str]

    def records(self, file_format: str) -> Records: ...

    def extraction_counts(self, site: str) -> dict[str, int | None]: ...


@dataclass(frozen=True)
class Output:
    """The destination of a trace.

    Attributes:
        folder: the output folder. Jobs overwrite only their own subfolders, and move the previous
            contents to `<folder>_replaced`.
        file_format: `csv` or `jsonl`.
        quarantine_folder: the folder for unreadable input; defaults to `<folder>_quarantine`.
        strict: fail on unreadable input, before anything is published.
        gzip: compress the published files.
    """

    folder: str
    file_format: str = CSV
    quarantine_folder: str | None = None
    strict: bool = False
    gzip: bool = False

    def __post_init__(self) -> None:
        require_choice(self.file_format, FORMATS, "format")

    @classmethod
    def in_scratch(cls, spark: SparkSession, file_format: str = CSV) -> Output:
        """Create a temporary destination that lasts until the application ends."""
        return cls(join(create_scratch_dir(spark, "traces"), "published"), file_format)

    def path(self, trace_type: str) -> str:
        """Return the output path of the instance or machine trace."""
        return join(self.folder, f"{trace_type}_events")

    def write(self, trace: Trace, partitions: DataFrame | None = None) -> None:
        """Publish a full trace, replacing any existing one, with a subfolder per `partitions` row."""
        records = trace.records(self.file_format)
        subfolder = f"{trace.trace_type}_events"
        with staged(
            records.rows.sparkSession, self.folder, [subfolder]
        ) as staging_folder:
            write_records(
                records, join(staging_folder, subfolder), partitions, self.gzip
            )

    def quarantine(self, spark: SparkSession) -> Quarantine:
        """Return the quarantine. It must be outside the output folder to keep raw input private."""
        output_location = Location(spark, self.folder)
        quarantine_path = (
            self.quarantine_folder or f"{output_location.uri()}_quarantine"
        )
        if output_location.contains(Location(spark, quarantine_path)):
            raise ValueError(
                f"the quarantine {quarantine_path} must lie outside the published folder"
            )
        return Quarantine(quarantine_path, self.strict)


def site_folders(spark: SparkSession, sites: Sites) -> DataFrame:
    """Validate the instance types of `sites` and return the site names as a DataFrame."""
    return literal_table(spark, ["site"], [(site,) for site in require_sites(sites)])
