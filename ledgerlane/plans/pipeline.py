"""The run entry point: validate a feed's arguments, ingest one run, convert the destination.

Arguments are checked before any side effect: a bad ledger backend, read
mode, schema, source format or partition column, or an existing result
directory, stops the run with a clear error and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlane import fsutil
from ledgerlane.operators.config_check import READ_MODES, TRACE_METHODS, PARTITION_BY_FILE
from ledgerlane.plans.convert import convert_directory
from ledgerlane.plans.ingest import ingest
from ledgerlane.sources.ledger import CsvLedger, TableLedger
from ledgerlane.sources.schema import check_schema_text


class InvalidJobArguments(ValueError):
    """The job's arguments fail validation; nothing was moved or written."""


@dataclass
class JobArguments:
    """The ten arguments of one feed's job."""

    source_directory: str
    destination_directory: str
    trace_path: str
    trace_file_name: str
    schema_text: str
    result_file: str
    read_mode: str
    partition_column: str
    source_file_format: str
    trace_method: str
    ledger_table: str = "TRACETABLE"
    source_label: str | None = None
    destination_label: str | None = None


def problems(args: JobArguments) -> list[str]:
    """Every problem with the arguments, in a fixed order; empty when they are usable."""
    found = []
    if args.trace_method not in TRACE_METHODS:
        found.append("bad_trace_method")
    if args.read_mode not in READ_MODES:
        found.append("bad_read_mode")
    verdict = check_schema_text(args.schema_text)
    if not verdict["valid"]:
        found.append("invalid_schema")
    if (args.source_file_format or "").lower() != "csv":
        found.append("bad_format")
    if verdict["valid"]:
        names = [n.lower() for n in verdict["names"]]
        if args.partition_column.lower() != PARTITION_BY_FILE and args.partition_column.lower() not in names:
            found.append("bad_partition_column")
    if fsutil.exists(args.result_file):
        found.append("result_exists")
    return found


def ledger_for(args: JobArguments) -> CsvLedger | TableLedger:
    if args.trace_method == "file":
        return CsvLedger(f"{args.trace_path.rstrip('/')}/{args.trace_file_name}")
    return TableLedger(args.ledger_table)


def run_pipeline(spark: SparkSession, args: JobArguments) -> tuple[DataFrame, DataFrame]:
    """Validate, ingest one run, then convert the whole destination.

    Returns (audit rows of the run, converted records read back).
    """
    found = problems(args)
    if found:
        raise InvalidJobArguments(f"job arguments refused: {', '.join(found)}")
    audit = ingest(
        spark,
        args.source_directory,
        args.destination_directory,
        ledger_for(args),
        source_label=args.source_label,
        destination_label=args.destination_label,
    )
    records = convert_directory(
        spark,
        args.destination_directory,
        args.schema_text,
        args.partition_column,
        args.result_file,
        args.read_mode,
    )
    return audit, records
