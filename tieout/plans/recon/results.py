"""Store reconciliation history in one result table per origin."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tieout.operators.reconcile import SURPLUS, TARGET_SUFFIX, label_counts
from tieout.sources.locations import Location
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import create_small_df

PARTITION_COLUMNS = ("fecha_validacion", "fecha_corte", "id_parametro")
POSITIONS = 5
# Result rows are mostly text and digits, which the default codec compresses poorly.
CODEC = "zstd"

# Run outcomes, in addition to those of ``RuleValidationError``. All but the first are failures.
WRITTEN = "written"
BAD_PARAMETER = "bad_parameter"
NO_CUT_DATE = "no_cut_date"
WRITE_ERROR = "write_error"

_LABELLED, _UNDATED = "labelled", "undated"
_REPORT_SCHEMA = "fecha_validacion date, id_parametro bigint, origen string, outcome string, detail string"


@dataclass(frozen=True)
class RunReport:
    """The outcome of running one rule for one origin."""

    rule_id: int | None
    origin: str | None
    outcome: str
    detail: str = ""

    @property
    def succeeded(self) -> bool:
        return self.outcome == WRITTEN


@dataclass(frozen=True)
class ResultStore:
    """Result tables in ``tables/origen=<origin>/rows=labelled``, partitioned by ``PARTITION_COLUMNS``.

    Rows with no cut date on either side have no date partition and are quarantined in
    ``rows=undated`` by the same write. All rules share one schema of string columns: ``valorN`` for
    the source and ``valorN_az`` for the target. At the positions in ``backfill``, surplus rows copy
    the target value to the source column, so that reports grouped by that column still include them.
    """

    folder: Location
    backfill: tuple[int, ...] = (2,)

    def write(
        self,
        labelled: DataFrame,
        origin: str,
        rule_id: int,
        validation_date: date,
        is_full_run: bool = False,
    ) -> None:
        """Write a run's results, overwriting only the partitions for which it has rows.

        Only a run over the entire source (``is_full_run``) can confirm that no undated rows remain.
        In that case, previously quarantined rows are cleared after the new rows are written.
        """
        n_rule_positions = (
            sum(name.startswith("valor") for name in labelled.columns) // 2
        )
        n_positions = max(n_rule_positions, POSITIONS)
        cut_date = coalesce("fecha_corte", "fecha_corte_az")
        rows = labelled.select(
            when(cut_date.isNull(), _UNDATED).otherwise(_LABELLED).alias("rows"),
            lit(rule_id).alias("id_parametro"),
            lit(validation_date).alias("fecha_validacion"),
            cut_date.alias("fecha_corte"),
            _as_text("fecha_corte_az").alias("fecha_corte_az"),
            *(
                column
                for position in range(1, n_positions + 1)
                for column in self._position(position, n_rule_positions)
            ),
            "estado",
        )
        table = self._all(n_positions).section(origin)
        undated_partitions = [(_UNDATED, validation_date, None, rule_id)]
        previous_files = (
            set(table.read(undated_partitions).inputFiles()) if is_full_run else set()
        )
        table.replace_partitions(rows, CODEC)
        if previous_files and previous_files == set(
            table.read(undated_partitions).inputFiles()
        ):
            table.empty_partitions(undated_partitions)

    def write_reports(
        self, reports: Iterable[RunReport], validation_date: date
    ) -> None:
        """Write the reports from a run of all rules, overwriting any for the same validation date."""
        rows = [(validation_date, *astuple(report)) for report in reports]
        self._reports().replace_partitions(
            create_small_df(self.folder.spark, rows, _REPORT_SCHEMA)
        )

    def table_of(self, origin: str) -> StoredTable:
        """Return the result table for an origin."""
        return self._all(POSITIONS).section(origin).section(_LABELLED)

    def read(self, n_positions: int = POSITIONS) -> DataFrame:
        """Read the results for all origins; increase ``n_positions`` for rules with more columns."""
        return (
            self._all(n_positions).read().filter(col("rows") == _LABELLED).drop("rows")
        )

    def read_undated(self, n_positions: int = POSITIONS) -> DataFrame:
        """Read the rows that were quarantined because neither side has a cut date."""
        return (
            self._all(n_positions).read().filter(col("rows") == _UNDATED).drop("rows")
        )

    def partition_counts(self) -> DataFrame:
        """Return total and per-label row counts for each stored partition."""
        counts = [count("*").alias("n_rows"), *label_counts()]
        return self.read().groupBy("origen", *PARTITION_COLUMNS).agg(*counts)

    def scorecard(self) -> DataFrame:
        """Return the stored run reports with per-label and undated row counts."""
        run_key = ["fecha_validacion", "id_parametro", "origen"]
        is_labelled = col("rows") == _LABELLED
        counts = (
            self._all(POSITIONS)
            .read()
            .withColumn("estado", when(is_labelled, col("estado")))
            .groupBy(*run_key)
            .agg(*label_counts(), count_if(~is_labelled).alias("n_undated"))
        )
        return (
            self._reports()
            .read()
            .drop("detail")
            .join(counts, run_key, "left")
            .fillna(0)
        )

    def _reports(self) -> StoredTable:
        return StoredTable.declare(
            self.folder / "reports", _REPORT_SCHEMA, "fecha_validacion"
        )

    def _position(self, position: int, n_rule_positions: int) -> list[Column]:
        col_names = f"valor{position}", f"valor{position}{TARGET_SUFFIX}"
        if position > n_rule_positions:
            return [lit(None).alias(name) for name in col_names]
        source, target = map(_as_text, col_names)
        if position in self.backfill:
            source = when(col("estado") == SURPLUS, target).otherwise(source)
        return [source.alias(col_names[0]), target.alias(col_names[1])]

    def _all(self, n_positions: int) -> StoredTable:
        values_ddl = "".join(
            f"valor{n} string, valor{n}_az string, " for n in range(1, n_positions + 1)
        )
        ddl = (
            "origen string, `rows` string, id_parametro bigint, fecha_validacion date,"
            f" fecha_corte date, fecha_corte_az string, {values_ddl}estado string"
        )
        return StoredTable.declare(
            self.folder / "tables", ddl, "origen", "rows", *PARTITION_COLUMNS
        )


def _as_text(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))
