"""Streaming jobs over the response export and its corrections.

Each job reads its table as a stream, keeps exactly-once progress in a
checkpoint, and maintains its result through an ``UpsertLog``; calling a job
again resumes from the checkpoint and only reads what arrived since. Copies of
a response are dropped by a keyed deduplication whose state keeps every key
seen, so a copy is recognised at any distance in the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions import sqltext as sq
from tableprep.functions.missing import load_missing_codes
from tableprep.operators import catalog as cat
from tableprep.operators import corrections as corr
from tableprep.sources import tables
from tableprep.streaming.upsert import UpsertLog, run_to_end, stream_location, table_stream

MICROS_PER_DAY = 86_400_000_000


def _responses_stream(spark: SparkSession, root: str) -> DataFrame:
    path = tables.table_path(root, "responses")
    return table_stream(spark, path, spark.read.parquet(path).schema)


def missing_profile_stream(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct responses and missing answers per wave and requested variable, kept current as responses stream in."""
    static = tables.responses(spark, root)
    codes = load_missing_codes(tables.missing_codes_table(spark, root))
    variables = cat.present_variables(cat.reconcile_schema(tables.variable_catalog(spark, root), static.columns))
    types = {f.name: f.dataType for f in static.schema.fields}
    items = ", ".join(
        f"named_struct('variable', {sq.text(v)}, 'miss', CAST({sq.missing(v, types[v], codes.general)} AS INT))"
        for v in variables
    )
    where = stream_location(spark, "missing_profile", root)
    sink = UpsertLog(f"{where}/result", ["wave", "variable"])
    if variables:
        uniq = _responses_stream(spark, root).dropDuplicates([config.key])
        cells = sq.select(uniq, ["wave", f"inline(array({items}))"])
        counts = cells.groupBy("wave", "variable").agg(
            F.count(F.lit(1)).cast("bigint").alias("responses"), F.sum("miss").cast("bigint").alias("missing_n"),
        )
        run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{where}/checkpoint")
    return sink.current(spark, "wave int, variable string, responses bigint, missing_n bigint")


def daily_submissions_stream(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct responses and respondents per UTC day of submission, late arrivals included.

    No watermark is set, so a row is never dropped for arriving late. The
    streaming state is one count per day and respondent; the per-day figures
    are summed from it when read.
    """
    where = stream_location(spark, "daily_submissions", root)
    sink = UpsertLog(f"{where}/result", ["day", "respondent_id"])
    uniq = _responses_stream(spark, root).dropDuplicates([config.key])
    day = F.expr(f"date_from_unix_date(CAST(floor(unix_micros(submitted_at) / {MICROS_PER_DAY}) AS INT))")
    per = uniq.groupBy(day.alias("day"), "respondent_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    run_to_end(per.writeStream.outputMode("update").foreachBatch(sink.write_batch), f"{where}/checkpoint")
    current = sink.current(spark, "day date, respondent_id bigint, n bigint")
    return current.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("responses"), F.count(F.lit(1)).cast("bigint").alias("respondents"),
    )


def corrections_upsert_stream(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Winning correction per answer as corrections stream in, merged into the response table.

    The winner is a running ``max_by`` on (corrected_at, correction_id), so an
    older edit arriving late never replaces a newer one. Corrections naming an
    unknown variable or response go to a quarantine folder. After the stream
    has caught up, the winners are merged into the response table, written
    beside the result in a new folder per run.
    """
    responses = tables.responses(spark, root)
    columns = corr.correctable_columns(responses, [config.key])
    path = tables.table_path(root, "response_corrections")
    stream = corr.normalise(table_stream(spark, path, spark.read.parquet(path).schema))
    keys = responses.select(F.col(config.key).alias("response_id"))
    known_var = sq.name_in("variable", columns)
    where = stream_location(spark, "corrections_upsert", root)
    accepted = stream.filter(known_var).join(keys, "response_id", "left_semi")
    rejected = stream.filter(~known_var).withColumn("reason", F.lit("unknown variable")).unionByName(
        stream.filter(known_var).join(keys, "response_id", "left_anti").withColumn("reason", F.lit("unknown response")),
    )
    run_to_end(
        rejected.writeStream.outputMode("append").format("parquet").option("path", f"{where}/quarantine"),
        f"{where}/quarantine_checkpoint",
    )
    sink = UpsertLog(f"{where}/result", ["response_id", "variable"])
    run_to_end(
        corr.winners(accepted).writeStream.outputMode("update").foreachBatch(sink.write_batch),
        f"{where}/checkpoint",
    )
    win = sink.current(
        spark, "response_id bigint, variable string, value_after double, correction_id bigint, corrections bigint",
    )
    answered = corr.with_value_before(win, responses, columns, config.key)
    corrected = corr.apply_winners(responses, win, columns, config.key)
    corrected.write.mode("errorifexists").parquet(f"{where}/responses_corrected/run-{uuid.uuid4().hex[:12]}")
    return answered
