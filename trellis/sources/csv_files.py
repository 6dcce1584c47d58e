"""CSV interchange files: the extracts as downstream loaders receive them.

Written with a header, RFC 4180 quoting (a quote inside a field is doubled),
NULL and '' both as an empty field, dates as yyyy-MM-dd and nothing trimmed.
Read back by header name with every value as text, in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}

#: Files up to this size are each read by one task; the records of larger ones are put together from lines.
WHOLE_FILE_BYTES = 128 << 20
#: Neighbouring rows of a file travel in runs of 2 to this power, so that no task gets a whole file in a shuffle.
RUN_BITS = 13


def text_columns(df: DataFrame, names) -> list:
    """The columns as the text the CSV writer puts in the file (NULL as '')."""
    types = dict(df.dtypes)
    out = []
    for name in names:
        c = F.col(name)
        text = F.date_format(c, "yyyy-MM-dd") if types[name] == "date" else c.cast("string")
        out.append(F.coalesce(text, F.lit("")).alias(name))
    return out


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a DataFrame as CSV files with a header.

    `single_file` gathers the rows into one file, keeping their order; meant
    for small hand-offs. Large extracts are written as many part files.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read CSV files by header name, every value as text, with a file-order ordinal.

    Fails when a required header is missing; extra columns are ignored and an
    empty field reads as ''. Large files are shared by several tasks, also when
    quoted fields hold line breaks. Files known to hold none inside a field can be
    read with `multi_line=False`, which saves putting records together.
    `ordinal` is the 1-based record position, files taken in path order.
    """
    raw = spark.read.options(**{**READ_OPTIONS, "multiLine": str(multi_line).lower()}).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks required columns: {missing}")
    if multi_line and _has_large_file(spark, path):
        rows = _parsed_records(spark, path, raw.columns)
        return rows.select("ordinal", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    tagged = raw.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
    )
    return with_file_ordinal(tagged, columns)


def read_records(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files like `read_csv`, but keep a record's missing end apart from empty fields.

    A field beyond the end of a short record is NULL, an empty one is ''. Spark gives
    NULL for both; it also hands over the text of every record that is shorter than the
    header, and the number of its fields tells them apart.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"CSV header lacks required columns: {missing}")
    large = _has_large_file(spark, path)
    if large:
        raw = _parsed_records(spark, path, header, short="_short")
    else:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_short"]])
        # Every field must be parsed for a short record to be noticed.
        raw = spark.read.schema(schema).options(
            **READ_OPTIONS, columnNameOfCorruptRecord="_short", columnPruning="false", enforceSchema="false"
        ).csv(path)
    # Commas outside quotes part the fields.
    bare = F.regexp_replace("_short", r'"(?:[^"]|"")*+"', "")
    fields = F.coalesce(F.length(bare) - F.length(F.translate(bare, ",", "")) + 1, F.lit(len(header)))
    counted = raw.withColumn("_fields", fields)
    values = [F.when(F.col("_fields") > header.index(c), F.coalesce(F.col(c), F.lit(""))).alias(c) for c in columns]
    if large:
        return counted.select("ordinal", *values)
    tagged = counted.select(
        *values, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
    )
    return with_file_ordinal(tagged, columns)


def _has_large_file(spark: SparkSession, path: str) -> bool:
    sizes = spark.read.format("binaryFile").load(path).select("length")
    return not sizes.where(F.col("length") > WHOLE_FILE_BYTES).isEmpty()


def _left_open(text: Column) -> Column:
    """Whether a text that starts outside quotes ends inside a quoted field."""
    quoted = r'"[^"]*+(?:""[^"]*+)*+'
    return text.rlike(rf'\A(?:{quoted}"[^,]*+,|[^",][^,]*+,|,)*+{quoted}\z')


def _quotes_before(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds `_out` and `_in`: whether a row starts inside quotes if its group starts outside or inside them.

    `_a` and `_b` say the same of the end of a row, by how the row itself starts. A row either
    settles the state (`_a` = `_b`), turns it round or leaves it, so the last settled
    state and the turns since then give it.
    """
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.col("_a") & ~F.col("_b")).cast("int")
    turned = rows.withColumn("_turns", F.sum(turn).over(upto))
    settled = F.when(F.col("_a") == F.col("_b"), F.struct(F.col("_a").alias("open"), F.col("_turns").alias("turns")))
    known = turned.withColumn("_last", F.last(settled, ignorenulls=True).over(before))
    odd = (F.col("_turns") - turn - F.coalesce("_last.turns", F.lit(0))) % 2 == 1
    return known.withColumns({
        "_out": F.coalesce("_last.open", F.lit(False)) != odd, "_in": F.coalesce("_last.open", F.lit(True)) != odd,
    }).drop("_turns", "_last")


def _parsed_records(spark: SparkSession, path: str, header: list[str], short: str | None = None) -> DataFrame:
    """`ordinal` and the `header` columns of every record, read line by line so that tasks can share a file.

    A line alone does not tell whether it starts inside a quoted field. Each run of lines is
    therefore read for both cases; the ends of the runs before it then tell which one holds. With `short`,
    that column gets the text of records with another number of fields, and files with another header fail.
    """
    first = spark.read.text(path, lineSep="\n").first()
    line_end = "\r\n" if first and first.value.endswith("\r") else "\n"
    lines = spark.read.text(path, lineSep=line_end).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_tag"),
        _left_open(F.col("value")).alias("_a"), _left_open(F.concat(F.lit('"'), "value")).alias("_b"),
    ).withColumn("_run", F.shiftright("_tag", RUN_BITS))
    part = ["_file", "_block", "_run"]
    upto = Window.partitionBy(*part).orderBy("_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Blank lines between records are none.
    starts = lambda inside: F.sum((~F.col(inside) & (F.col("value") != "")).cast("long")).over(upto)
    placed = _quotes_before(lines, part, ["_tag"]).withColumns({"_n_out": starts("_out"), "_n_in": starts("_in")})
    after = lambda inside: F.when(F.col(inside), F.col("_b")).otherwise(F.col("_a"))
    ends = F.max_by(F.struct(after("_out").alias("_a"), after("_in").alias("_b"), "_n_out", "_n_in"), "_tag").alias("_end")
    parts = _quotes_before(placed.groupBy(*part).agg(ends).select(*part, "_end.*"), ["_file"], ["_block", "_run"])
    records = F.when(F.col("_out"), F.col("_n_in")).otherwise(F.col("_n_out"))
    # One row per run, so one task can add them up.
    earlier = lambda window: F.coalesce(F.sum(records).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        *part, F.col("_out").alias("_inside"), earlier(Window.partitionBy("_file").orderBy("_block", "_run")).alias("_in_file"),
        (earlier(Window.orderBy(*part)) - F.dense_rank().over(Window.orderBy("_file"))).alias("_before"),
    )
    own = lambda name: F.when(F.col("_inside"), F.col(f"{name}in")).otherwise(F.col(f"{name}out"))
    numbered = placed.join(parts, part).where(own("_") | (F.col("value") != "")).select(
        "_file", (F.col("_in_file") + own("_n_")).alias("_number"), (F.col("_before") + own("_n_")).alias("ordinal"),
        F.struct("_block", "_tag", "value").alias("_line"),
    )
    whole = numbered.groupBy("_file", "_number", "ordinal").agg(F.sort_array(F.collect_list("_line")).alias("_lines"))
    # Spark's own reader also gives line breaks inside fields as \n.
    text = F.array_join(F.transform("_lines", lambda line: line["value"]), "\n")
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*header, *([short] if short else [])])
    options = {k: v for k, v in READ_OPTIONS.items() if k != "header"} | {"lineSep": "\n"}
    if short:
        options["columnNameOfCorruptRecord"] = short
    parsed = whole.select("_number", "ordinal", F.from_csv(text, fields, options).alias("_record")).select("_number", "ordinal", "_record.*")
    is_record = F.col("_number") > 1
    if short:
        same = F.array(*header).eqNullSafe(F.array(*map(F.lit, header)))
        is_record = F.when(is_record, True).when(same, False).otherwise(F.raise_error(F.lit("CSV files have different headers")).cast("boolean"))
    return parsed.where(is_record).drop("_number")


def with_file_ordinal(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Turn (file path, split start, increasing tag) into a global 1-based record position.

    Rows of one split of a file are read by one task, so they are contiguous
    and increasing in tag. Each split is cut into runs of neighbouring rows, which
    keep the tasks of a join even however large the files are. Sizes and first
    tags form a table with one row per run; a cumulative sum over it, in file then
    split order, gives each run's offset. That table grows with the rows, so
    it carries no broadcast hint: adaptive execution broadcasts it when its
    measured size allows, and joins it by sort-merge otherwise.
    """
    run = ["_file", "_block", "_run"]
    rows = tagged.withColumn("_run", F.shiftright("_tag", RUN_BITS))
    runs = rows.groupBy(*run).agg(F.count(F.lit(1)).alias("_size"), F.min("_tag").alias("_first"))
    before = Window.orderBy(*run).rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*run, "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return rows.join(offsets, run).select(
        (F.col("_offset") + F.col("_tag") - F.col("_first") + F.lit(1)).cast("bigint").alias("ordinal"),
        *columns,
    )
