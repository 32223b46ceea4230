"""Dry run of a CSV load that reports dropped rows, modified rows and constraint violations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicroster.operators.constraints import FAULTS, with_faults
from civicroster.operators.frames import top_rows_per_group, union_all
from civicroster.plans.quality.audits import as_json
from civicroster.sources.concurrency import side_by_side
from civicroster.sources.csv_files import CsvFiles
from civicroster.sources.scratch import materialize
from civicroster.tables import DEFAULT_LOAD_TIME, PLACES, TABLES, TableSpec


class DryRun:
    """Parses and cleans the files once, materialising the result in the scratch folder.

    No table is created or modified. Primary and foreign keys are validated across the cleaned rows
    of all accepted files.
    """

    def __init__(self, files: CsvFiles, load_time: datetime = DEFAULT_LOAD_TIME):
        def parse(table: TableSpec) -> DataFrame:
            return materialize(files.judged_records(table, load_time), table.name)

        self._files = files
        self._records = side_by_side(files.spark, parse, TABLES)

    def report(self, preview_rows: int = 5) -> DataFrame:
        """Returns each file's validation status, counts and a JSON ``preview`` of cleaned rows."""
        metrics = union_all(self._figures(table, preview_rows) for table in TABLES)
        joined = self._files.verdicts().join(
            metrics, ["file_path", "table_name"], "left"
        )
        return joined.fillna(0).fillna({"preview": "[]"})

    def offending_rows(self) -> DataFrame:
        """Returns cleaned rows that violate a constraint, as JSON with file path and ``faults``."""
        fault_names = (F.when(F.col(fault), fault) for fault in FAULTS)
        faults = F.concat_ws(",", *fault_names).alias("faults")
        table_reports = (
            self._checked(table).select(
                "file_path",
                table.label,
                faults,
                as_json(*table.columns).alias("row_json"),
            )
            for table in TABLES
        )
        return union_all(table_reports).filter(F.col("faults") != "")

    def _cleaned(self, table: TableSpec) -> DataFrame:
        return self._records[table].filter("kept")

    def _checked(self, table: TableSpec) -> DataFrame:
        return with_faults(self._cleaned(table), table, self._cleaned(PLACES))

    def _figures(self, table: TableSpec, preview_rows: int) -> DataFrame:
        is_well_formed = F.col("well_formed")
        is_valid = F.col("kept")
        row_counts = (
            F.count_if(~is_well_formed).alias("rows_malformed"),
            F.count_if(is_well_formed & ~is_valid).alias("rows_removed"),
            F.count_if(is_valid).alias("rows_cleaned"),
            F.count_if(is_valid & F.col("rewritten")).alias("rows_rewritten"),
        )
        fault_counts = (F.count_if(fault).alias(fault) for fault in FAULTS)
        top_rows = top_rows_per_group(
            self._cleaned(table), "file_path", table.key, preview_rows, "no"
        )
        preview = F.format_string(
            "[%s]", F.array_join(F.collect_list(as_json(*table.columns)), ",")
        )
        return (
            self._records[table]
            .groupBy("file_path", table.label)
            .agg(*row_counts)
            .join(
                self._checked(table).groupBy("file_path").agg(*fault_counts),
                "file_path",
                "left",
            )
            .join(
                top_rows.groupBy("file_path").agg(preview.alias("preview")),
                "file_path",
                "left",
            )
            .withColumnRenamed("missing_value", "missing_required")
        )
