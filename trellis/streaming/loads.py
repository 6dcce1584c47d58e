"""Continuous loads: extract rows arrive as a stream and are merged batch by batch.

Each micro-batch goes through the same plans as the batch load (quarantine,
staging, merge) inside `foreachBatch`. A batch writes its target snapshot
under its batch id and publishes it; a batch replayed after a restart finds
its own commit already published and does nothing, so no row is merged
twice. Structured Streaming's checkpoint keeps which input files were
consumed, so a restart neither skips nor repeats input rows.

Rows must arrive in line order (files in line order); then, batch after
batch, the last row of a key wins and new ids follow first arrival, exactly
as in one batch load over all rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.operators import validation
from trellis.operators.merge import MERGE_FLAG
from trellis.plans import loads
from trellis.settings import DEFAULT_LOAD_TS, LoadParams
from trellis.sources import schemas
from trellis.sources.store import TableStore
from trellis.sources.tables import conform

PENDING_LINKS = "pending_links"


class StreamingTargets:
    """The targets a stream updates, versioned per batch in a table store."""

    def __init__(self, spark: SparkSession, store: TableStore, initial: dict[str, DataFrame]):
        self.spark = spark
        self.store = store
        self.initial = initial

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        path = self.store.published().get(table)
        if path is None:
            return self.initial[table]
        return conform(self.spark.read.parquet(path), schema)

    def already_published(self, batch_id: int) -> bool:
        log = self.store.commit_log()
        if log is None:
            return False
        return log.where(F.col("run_id") == f"batch-{batch_id}").limit(1).count() > 0

    def write(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        version = f"batch-{batch_id:09d}"
        paths = {name: self.store.write_snapshot(df, name, version) for name, df in tables.items()}
        self.store.publish(paths, f"batch-{batch_id}")


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run_until_drained(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_load_actions(
    spark: SparkSession,
    source: str,
    target: DataFrame,
    store: TableStore,
    params: LoadParams = LoadParams(),
    load_ts: datetime = DEFAULT_LOAD_TS,
    files_per_batch: int = 1,
) -> DataFrame:
    """Merge enrolment-point rows into the action target as they arrive; returns the final target."""
    targets = StreamingTargets(spark, store, {"cible_action": target})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if targets.already_published(batch_id):
            return
        rows = conform(batch, schemas.PIA_CSV)
        rejects = validation.quarantine_pia_rows(rows).where(F.col("loader") == "action")
        rejects.write.mode("overwrite").parquet(f"{store.root}/rejects/pia/batch-{batch_id:09d}")
        current = targets.current("cible_action", schemas.CIBLE_ACTION)
        merged = loads.load_action(current, rows, params, load_ts).drop(MERGE_FLAG)
        targets.write({"cible_action": merged}, batch_id)

    _run_until_drained(_stream(spark, source, schemas.PIA_CSV, files_per_batch), handle,
                       f"{store.root}/_stream_checkpoint")
    return targets.current("cible_action", schemas.CIBLE_ACTION)


def stream_load_teachings(
    spark: SparkSession,
    source: str,
    actions: DataFrame,
    teachings: DataFrame,
    links: DataFrame,
    store: TableStore,
    params: LoadParams = LoadParams(),
    load_ts: datetime = DEFAULT_LOAD_TS,
    files_per_batch: int = 1,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge teaching rows and their links as they arrive.

    Links that do not resolve yet are kept as pending and tried again with
    each later batch; those still pending when the stream is drained are the
    link rejects. Returns the final teaching target, link target and rejects.
    """
    pending_schema = T.StructType([
        T.StructField("cod_ref_com_acn", T.StringType()), T.StructField("cod_ref_com_ens", T.StringType()),
    ])
    targets = StreamingTargets(spark, store, {
        "cible_enseignement": teachings,
        "cible_action_enseignement": links,
        PENDING_LINKS: spark.createDataFrame([], pending_schema),
    })

    def handle(batch: DataFrame, batch_id: int) -> None:
        if targets.already_published(batch_id):
            return
        rows = conform(batch, schemas.ENSEIGNEMENT_CSV)
        validation.quarantine_enseignement_rows(rows).write.mode("overwrite").parquet(
            f"{store.root}/rejects/enseignement/batch-{batch_id:09d}"
        )
        current = targets.current("cible_enseignement", schemas.CIBLE_ENSEIGNEMENT)
        merged = loads.load_enseignement(current, rows, params, load_ts).drop(MERGE_FLAG)
        version = f"batch-{batch_id:09d}"
        teaching_path = store.write_snapshot(merged, "cible_enseignement", version)
        merged = conform(spark.read.parquet(teaching_path), schemas.CIBLE_ENSEIGNEMENT)

        new_links = loads.link_keys(rows, params)
        pending = targets.current(PENDING_LINKS, pending_schema)
        resolved = loads.resolve_keys(new_links.unionByName(pending).distinct(), actions, merged)
        link_target = targets.current("cible_action_enseignement", schemas.CIBLE_ACTION_ENSEIGNEMENT)
        link_merged = loads.load_action_enseignement(link_target, resolved).drop(MERGE_FLAG)
        still_pending = resolved.where(F.col("status") != "ok").select("cod_ref_com_acn", "cod_ref_com_ens")
        paths = {
            "cible_enseignement": teaching_path,
            "cible_action_enseignement": store.write_snapshot(link_merged, "cible_action_enseignement", version),
            PENDING_LINKS: store.write_snapshot(still_pending, PENDING_LINKS, version),
        }
        store.publish(paths, f"batch-{batch_id}")

    _run_until_drained(_stream(spark, source, schemas.ENSEIGNEMENT_CSV, files_per_batch), handle,
                       f"{store.root}/_stream_checkpoint")
    final_pending = targets.current(PENDING_LINKS, pending_schema)
    rejects = loads.resolve_keys(
        final_pending, actions, targets.current("cible_enseignement", schemas.CIBLE_ENSEIGNEMENT)
    )
    return (
        targets.current("cible_enseignement", schemas.CIBLE_ENSEIGNEMENT),
        targets.current("cible_action_enseignement", schemas.CIBLE_ACTION_ENSEIGNEMENT),
        rejects,
    )


def stream_quarantine(
    spark: SparkSession, source: str, folder: str, files_per_batch: int = 1
) -> DataFrame:
    """Split arriving teaching rows into accepted rows and rejects; returns all rejects.

    Each batch overwrites its own output folders, so a replayed batch writes
    the same rows again rather than adding them twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = conform(batch, schemas.ENSEIGNEMENT_CSV)
        reason = validation.teaching_reject_reason()
        tagged = rows.withColumn("_reason", reason)
        tagged.where(F.col("_reason").isNull()).drop("_reason").write.mode("overwrite").parquet(
            f"{folder}/accepted/batch={batch_id}"
        )
        tagged.where(F.col("_reason").isNotNull()).select(
            "line_no", "code_objet_maquette", F.col("_reason").alias("reason")
        ).write.mode("overwrite").parquet(f"{folder}/rejects/batch={batch_id}")

    _run_until_drained(_stream(spark, source, schemas.ENSEIGNEMENT_CSV, files_per_batch), handle,
                       f"{folder}/_stream_checkpoint")
    reject_schema = T.StructType([
        T.StructField("line_no", T.LongType()), T.StructField("code_objet_maquette", T.StringType()),
        T.StructField("reason", T.StringType()), T.StructField("batch", T.LongType()),
    ])
    return spark.read.schema(reject_schema).parquet(f"{folder}/rejects").select(
        "line_no", "code_objet_maquette", "reason"
    )
