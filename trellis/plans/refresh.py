"""The extract refresh as a restartable job, and the jobs built on it.

The refresh reads the four sources once (with declared schemas), writes the
period table first, derives the current period from it, then writes the
programme, enrolment-point and teaching extracts as new snapshots and
publishes the four together. A restart with the same run id and `as_of`
reuses the snapshots already written; another `as_of` starts afresh.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trellis.operators import periods
from trellis.operators.ordinal import stored_positions
from trellis.plans import extracts
from trellis.settings import DEFAULT_AS_OF, as_utc
from trellis.sources import csv_files
from trellis.sources.store import RunLog, StopRequested, TableStore
from trellis.sources.tables import Sources, conform

EXTRACT_STEPS = ("periode", "formation", "pia", "enseignement")

def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table: its name and its number of rows, read back."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ExtractRefresh:
    """Rebuilds periode, formation, pia and enseignement for one instant."""

    def __init__(self, spark: SparkSession, store: TableStore, run_id: str, as_of: datetime = DEFAULT_AS_OF):
        self.spark = spark
        self.store = store
        self.as_of = as_utc(as_of)
        stamp = self.as_of.strftime("%Y%m%dT%H%M%S.%f")
        self.version = f"{run_id}-{stamp}"
        self.log = RunLog(spark, f"{store.root}/runs/{self.version}")
        recorded = self.log.start({"as_of": self.as_of.isoformat()})
        if recorded.get("as_of") != self.as_of.isoformat():
            raise ValueError(f"run {self.version} was started for {recorded.get('as_of')}")

    def _current_period(self, src: Sources) -> DataFrame:
        """Current period rows, read from the written period table."""
        periode = self.spark.read.parquet(self.store.snapshot_path("periode", self.version))
        current_ids = periode.where(F.col("courante")).select("id")
        return src.espace.join(current_ids, "id", "left_semi").select(
            "id", "code", "date_debut_validite", "date_fin_validite"
        )

    def _compute(self, step: str, src: Sources) -> DataFrame:
        if step == "periode":
            return periods.build_periode(src.espace, self.as_of)
        current = self._current_period(src)
        if step == "formation":
            return extracts.build_formation_for(src, current)
        if step == "pia":
            return extracts.sort_for_export(
                extracts.build_pia_for(src, current, placement_column="_tie"), "code", tie=["_tie"]
            )
        if step == "enseignement":
            plan = extracts.teaching_plan(src, current)
            return extracts.sort_for_export(
                extracts.build_enseignement(plan, copy_column="_tie"), "code_objet_maquette", tie=["_tie"]
            )
        raise ValueError(step)

    def run(self, src: Sources, stop_after: str | None = None) -> dict[str, str]:
        paths = {}
        for step in EXTRACT_STEPS:
            done = self.log.finished(step)
            if done is None:
                obs = Observation(f"{step}_{self.version}")
                df = self._compute(step, src).observe(obs, F.count(F.lit(1)).alias("rows"))
                path = self.store.write_snapshot(df, step, self.version)
                done = {"rows": obs.get["rows"], "path": path}
                self.log.finish(step, done)
            paths[step] = done["path"]
            if stop_after == step:
                raise StopRequested(f"stopped after {step}")
        self.store.publish_once(paths, self.version)
        return paths

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.store.snapshot_path(name, self.version))


def export_csv(spark: SparkSession, refresh: ExtractRefresh, folder: str) -> DataFrame:
    """Write formation, pia and enseignement as CSV; per file the records and header read back."""
    out = None
    for name in ("formation", "pia", "enseignement"):
        path = f"{folder}/{name}"
        table = refresh.table(name)
        csv_files.write_csv(table, path)
        back = csv_files.read_csv(spark, path, table.columns)
        header = ",".join(table.columns)
        row = back.agg(F.count(F.lit(1)).alias("data_lines")).select(
            F.lit(name).alias("table_name"), "data_lines", F.lit(header).alias("header")
        )
        out = row if out is None else out.unionByName(row)
    return out


def extract_as_text(table: DataFrame, first: str, columns: tuple[str, ...], schema) -> DataFrame:
    """A written extract as the loaders receive it: text values, and line_no in sort order.

    The extract must be stored sorted on `first`, then the other columns, as
    `extracts.sort_for_export` leaves it; its lines are numbered as they are stored.
    """
    return lines_as_text(stored_positions(table, "line_no"), columns, schema)


def lines_as_text(numbered: DataFrame, columns: tuple[str, ...], schema) -> DataFrame:
    """Rows with a line_no as the loaders receive them, every value text."""
    return conform(numbered.select("line_no", *csv_files.text_columns(numbered, columns)), schema)
