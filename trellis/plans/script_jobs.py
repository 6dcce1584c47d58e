"""Script-rendering queries as jobs: render, write the text, return the statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.operators.ordinal import dense_positions
from trellis.plans import scripts
from trellis.settings import LoadParams
from trellis.sources.store import TableStore
from trellis.sources.tables import read_extracts, read_named
from trellis.workspace import new_run_folder


def _render(spark: SparkSession, script: DataFrame, label: str) -> DataFrame:
    scripts.write_script(script, f"{new_run_folder(spark, label)}/script")
    return script


def render_activite_script(spark: SparkSession, location: str) -> DataFrame:
    pia = read_named(spark, location, "pia_csv")
    return _render(spark, scripts.render_activite_script(pia), "activite-script")


def render_action_script(spark: SparkSession, location: str) -> DataFrame:
    pia = read_named(spark, location, "pia_csv")
    return _render(spark, scripts.render_action_script(pia), "action-script")


def render_enseignement_script(spark: SparkSession, location: str) -> DataFrame:
    ens = read_named(spark, location, "enseignement_csv")
    return _render(spark, scripts.render_enseignement_script(ens), "enseignement-script")


#: Script files in the order they are made; True for those that keep the statements of earlier runs.
SCRIPT_FILES = {"output_activite.sql": False, "output_actions.sql": True, "output_enseignement.sql": True}


def write_load_scripts(spark: SparkSession, location: str, output: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Write the three load scripts to `output`; one row per merge statement they now hold.

    The activity script is made anew, the other two go on with the statements of earlier runs.
    Each run writes its own folder `scripts/<run>` with all three, and publishes them together, so a
    run that fails leaves the earlier scripts as they are. A script is a folder of gzip text files,
    in statement order by name. Statements keep their position: numbers go on where the last run ended.
    """
    store = TableStore(spark, output)
    pia, enseignement = read_extracts(spark, location)
    made = (scripts.activity_statements(pia, params), scripts.action_statements(pia, params), scripts.teaching_statements(enseignement, params))
    number = store.last_commit() + 1
    run, published, paths = f"run-{number:06d}", store.published(), {}
    for (name, appended), statements in zip(SCRIPT_FILES.items(), made):
        earlier = spark.read.parquet(published[name]) if appended and name in published else None
        before = 0 if earlier is None else earlier.agg(F.max("position").alias("n")).first().n or 0
        merges = dense_positions(statements.where(F.col("target").isNotNull()), "seq", "position").withColumn("position", F.col("position") + before)
        rows = merges.unionByName(statements.where(F.col("target").isNull()), allowMissingColumns=True).withColumn("run", F.lit(number))
        paths[name] = store.write_snapshot(rows if earlier is None else earlier.unionByName(rows), name, run)
        whole = spark.read.parquet(paths[name]).orderBy("run", "seq")
        whole.select("statement").write.text(f"{store.root}/scripts/{run}/{name}", compression=scripts.COMPRESSION)
    store.publish(paths, run)
    parts = [spark.read.parquet(path).select(F.lit(name).alias("file_name"), "position", *scripts.TARGET_COLUMNS) for name, path in paths.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("target").isNotNull())


def generate_load_scripts(spark: SparkSession, location: str) -> DataFrame:
    """The merge statements in the three script files after two runs into one folder."""
    folder = new_run_folder(spark, "load-scripts")
    write_load_scripts(spark, location, folder)
    return write_load_scripts(spark, location, folder)
