"""The catalogue load as one restartable Spark application.

Steps run in dependency order: the source-system seed, activities, actions,
teachings, then the action-teaching links, which look ids up in the merged
actions and teachings. Each step writes its target as a new snapshot and
records its outcome counts in the run log; each step reads the snapshots of
the steps before it, so lineage is cut at every step. Once every step is
written, the targets are published together in one commit.

A run is identified by its id. Restarted with the same id, it takes the
recorded load time, skips the steps already written and carries on, so the
targets end as after one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.operators import validation
from trellis.operators.merge import MERGE_FLAG, merge, outcome_counts
from trellis.plans import loads
from trellis.settings import DEFAULT_LOAD_TS, LoadParams, as_utc
from trellis.sources import schemas
from trellis.sources.store import RunLog, StopRequested, TableStore
from trellis.sources.tables import Targets, conform

STEPS = (
    "logiciel_source",
    "cible_activite",
    "cible_action",
    "cible_enseignement",
    "cible_action_enseignement",
)

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("inserted", T.LongType(), False),
    T.StructField("updated", T.LongType(), False),
    T.StructField("unchanged", T.LongType(), False),
    T.StructField("rejected", T.LongType(), False),
])


@dataclass(frozen=True)
class SyncInputs:
    """What one load reads: the two text extracts and the five targets before it."""

    pia: DataFrame
    enseignement: DataFrame
    targets: Targets


@dataclass
class SyncResult:
    """Where each written target is, and its outcome counts."""

    paths: dict[str, str]
    counts: dict[str, dict]
    rejects: dict[str, str]
    commit: int | None

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, int(c["inserted"]), int(c["updated"]), int(c["unchanged"]), int(c["rejected"]))
            for name, c in ((n, self.counts[n]) for n in STEPS if n in self.counts)
        ]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


class CatalogSync:
    """Runs the load steps of one run id against a table store."""

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        run_id: str,
        params: LoadParams = LoadParams(),
        load_ts: datetime = DEFAULT_LOAD_TS,
    ):
        self.spark = spark
        self.store = store
        self.run_id = run_id
        self.folder = f"{store.root}/runs/{run_id}"
        self.log = RunLog(spark, self.folder)
        recorded = self.log.start({"load_ts": as_utc(load_ts).isoformat(), "params": asdict(params)})
        self.load_ts = datetime.fromisoformat(recorded["load_ts"])
        self.params = LoadParams(**recorded["params"])
        if self.params != params:
            raise ValueError(f"run {run_id!r} was started with {self.params}; give a load with other parameters its own run id")

    def _snapshot(self, table: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.store.snapshot_path(table, self.run_id)),
                       schemas.TARGETS[table])

    def _write_rejects(self, name: str, rejects: DataFrame, by: str | None = None) -> dict:
        """Write the refused rows beside the load; count them (per `by`) while writing."""
        obs = Observation(f"rejects_{name}_{self.run_id}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if by is not None:
            metrics += [
                F.count_if(F.col(by) == v).alias(v) for v in ("activite", "action")
            ]
        path = f"{self.folder}/rejects/{name}"
        rejects.observe(obs, *metrics).write.mode("overwrite").parquet(path)
        return {**obs.get, "path": path}

    def _staged(self, name: str, source: DataFrame) -> DataFrame:
        """Write what a step merges, so the extract is read and staged once however often the merge uses it."""
        path = f"{self.folder}/staged/{name}"
        source.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(source.schema).parquet(path)

    def _merge_step(self, table: str, merged: DataFrame, rejected: int, extra: dict | None = None) -> dict:
        obs = Observation(f"{table}_{self.run_id}")
        observed = merged.observe(obs, *outcome_counts())
        path = self.store.write_snapshot(observed.drop(MERGE_FLAG), table, self.run_id)
        counts = {**obs.get, "rejected": rejected, "path": path, **(extra or {})}
        self.log.finish(table, counts)
        return counts

    def run(
        self,
        inputs: SyncInputs,
        steps: tuple[str, ...] = STEPS,
        stop_after: str | None = None,
        publish: bool = True,
    ) -> SyncResult:
        counts: dict[str, dict] = {}
        rejects: dict[str, str] = {}
        t = inputs.targets
        p = self.params
        for step in steps:
            done = self.log.finished(step)
            if done is None:
                done = self._run_step(step, inputs, t, p)
            counts[step] = done
            if "rejects" in done:
                rejects[step] = done["rejects"]
            if stop_after == step:
                raise StopRequested(f"stopped after {step}")
        paths = {s: counts[s]["path"] for s in steps}
        commit = self.store.publish_once(paths, self.run_id) if publish else None
        return SyncResult(paths=paths, counts=counts, rejects=rejects, commit=commit)

    def recorded(self) -> SyncResult:
        """What this run has finished so far, from its log."""
        counts = {s: done for s in STEPS if (done := self.log.finished(s))}
        rejects = {s: c["rejects"] for s, c in counts.items() if "rejects" in c}
        return SyncResult({s: c["path"] for s, c in counts.items()}, counts, rejects, self.store.commit_of(self.run_id))

    def _run_step(self, step: str, inputs: SyncInputs, t: Targets, p: LoadParams) -> dict:
        if step == "logiciel_source":
            return self._merge_step(step, loads.seed_logiciel_source(t.logiciel_source), 0)
        if step == "cible_activite":
            rej = self._pia_rejects(inputs)
            source = self._staged(step, loads.activity_source(inputs.pia, p))
            merged = merge(t.cible_activite, source, loads.activity_spec(self.load_ts))
            return self._merge_step(step, merged, int(rej["activite"]), {"rejects": rej["path"]})
        if step == "cible_action":
            rej = self._pia_rejects(inputs)
            source = self._staged(step, loads.action_source(inputs.pia, p))
            merged = merge(t.cible_action, source, loads.action_spec(self.load_ts))
            return self._merge_step(step, merged, int(rej["action"]), {"rejects": rej["path"]})
        if step == "cible_enseignement":
            rej = self._write_rejects(
                "enseignement", validation.quarantine_enseignement_rows(inputs.enseignement)
            )
            source = self._staged(step, loads.teaching_source(inputs.enseignement, p))
            merged = merge(t.cible_enseignement, source, loads.teaching_spec(self.load_ts))
            return self._merge_step(step, merged, int(rej["rows"]), {"rejects": rej["path"]})
        if step == "cible_action_enseignement":
            resolved = self._staged(step, self.resolve_links(inputs))
            rej = self._write_rejects("links", resolved.where(F.col("status") != "ok"))
            merged = loads.load_action_enseignement(t.cible_action_enseignement, resolved)
            return self._merge_step(step, merged, int(rej["rows"]), {"rejects": rej["path"]})
        raise ValueError(f"unknown step {step!r}")

    def _pia_rejects(self, inputs: SyncInputs) -> dict:
        """Quarantine the enrolment-point rows once per run, for both loaders."""
        done = self.log.finished("_pia_rejects")
        if done is None:
            done = self._write_rejects("pia", validation.quarantine_pia_rows(inputs.pia), by="loader")
            self.log.finish("_pia_rejects", done)
        return done

    def resolve_links(self, inputs: SyncInputs) -> DataFrame:
        """Link keys resolved against this run's merged actions and teachings."""
        return loads.resolve_link_ids(
            inputs.enseignement, self._snapshot("cible_action"), self._snapshot("cible_enseignement"),
            self.params,
        )

    def target(self, table: str) -> DataFrame:
        """The target as this run wrote it."""
        return self._snapshot(table)
