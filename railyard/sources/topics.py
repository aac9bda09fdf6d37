"""Topic messages: decoding, quarantine, lag, and JSON publishing.

Messages of three topics carry unkeyed UTF-8 JSON objects.  Decoding keeps a
field only when it holds the JSON type the topic's schema expects (text, or
an integer for the counters); absent, null or mistyped fields give null,
unknown fields are dropped, and a value that is not one JSON object in
valid UTF-8 gives a row of nulls.  Values are parsed once into a VARIANT
(``try_parse_json``), so type checks stay in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.clock import iso_timestamp
from railyard.functions.delay import (delay_code, delay_label, delay_minutes, sql_delay_code,
                                      sql_delay_label, sql_delay_minutes)
from railyard.functions.records import ntz_lit, to_datetime
from railyard.sources.tables import topic_messages

TOPIC_SCHEDULE = "train-schedule"
TOPIC_REALTIME = "train-realtime"
TOPIC_DELAY = "train-delay"
TOPICS = [TOPIC_SCHEDULE, TOPIC_REALTIME, TOPIC_DELAY]

# Fields of each topic's messages, in serving-table order; "int" fields are
# JSON integers, all others JSON text.
SCHEDULE_FIELDS = [("run_ymd", "string"), ("trn_no", "string"), ("dptre_stn_cd", "string"),
                   ("dptre_stn_nm", "string"), ("arvl_stn_cd", "string"),
                   ("arvl_stn_nm", "string"), ("trn_plan_dptre_dt", "string"),
                   ("trn_plan_arvl_dt", "string"), ("data_type", "string"),
                   ("created_at", "string")]
STATUS_FIELDS = [("trn_no", "string"), ("dptre_stn_nm", "string"), ("arvl_stn_nm", "string"),
                 ("plan_dep", "string"), ("plan_arr", "string"), ("status", "string"),
                 ("progress_pct", "int"), ("data_type", "string"), ("created_at", "string")]
DELAY_FIELDS = [("run_ymd", "string"), ("trn_no", "string"), ("mrnt_nm", "string"),
                ("dptre_stn_nm", "string"), ("arvl_stn_nm", "string"), ("plan_dep", "string"),
                ("plan_arr", "string"), ("real_dep", "string"), ("real_arr", "string"),
                ("dep_delay", "int"), ("arr_delay", "int"), ("dep_status", "string"),
                ("arr_status", "string"), ("data_type", "string"), ("created_at", "string")]
TOPIC_FIELDS = {TOPIC_SCHEDULE: SCHEDULE_FIELDS, TOPIC_REALTIME: STATUS_FIELDS,
                TOPIC_DELAY: DELAY_FIELDS}

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def value_text(col="value") -> Column:
    """The message value as text, or null when it is not valid UTF-8."""
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def value_doc(col="value") -> Column:
    """The value parsed as a VARIANT when it is one JSON object in valid UTF-8, else null."""
    doc = F.try_parse_json(value_text(col))
    return F.when(F.schema_of_variant(doc).startswith("OBJECT"), doc)


def _field_kind(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def typed_field(doc: Column, name: str, kind: str) -> Column:
    """A field kept only when it holds the expected JSON type."""
    k = _field_kind(doc, name)
    if kind == "int":
        return F.when(k.isin(_INT_KINDS), F.try_variant_get(doc, f"$.{name}", "int"))
    return F.when(k == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def field_mismatch(doc: Column, name: str, kind: str) -> Column:
    """True when the field is present, not null, and of another JSON type."""
    k = _field_kind(doc, name)
    ok = k.isin(_INT_KINDS) if kind == "int" else (k == "STRING")
    return k.isNotNull() & (k != "VOID") & ~ok


def decode(messages: DataFrame, topic: str, keep=("msg_offset",)) -> DataFrame:
    """Messages of ``topic`` decoded under its schema (``created_at`` as sent)."""
    fields = TOPIC_FIELDS[topic]
    m = messages.where(F.col("topic") == topic).withColumn("_doc", value_doc("value"))
    return m.select(*keep, *[typed_field(F.col("_doc"), n, k).alias(n) for n, k in fields])


def with_ingest_time(decoded: DataFrame, stamp=None) -> DataFrame:
    """Replace the producer's ``created_at`` with the load time (a TIMESTAMP)."""
    t = F.current_timestamp() if stamp is None else F.lit(to_datetime(stamp)).cast("timestamp")
    return decoded.withColumn("created_at", t)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages of all three topics with their key decoded fields and a malformed flag."""
    m = messages.where(F.col("topic").isin(TOPICS)).withColumn("_doc", value_doc("value"))
    doc, topic = F.col("_doc"), F.col("topic")
    return m.select(
        "msg_offset", "topic",
        typed_field(doc, "trn_no", "string").alias("trn_no"),
        F.when(topic != TOPIC_REALTIME, typed_field(doc, "run_ymd", "string")).alias("run_ymd"),
        F.when(topic == TOPIC_REALTIME, typed_field(doc, "progress_pct", "int")).alias("progress_pct"),
        F.when(topic == TOPIC_DELAY, typed_field(doc, "arr_delay", "int")).alias("arr_delay"),
        doc.isNull().alias("malformed"))


def quarantine_reason(messages: DataFrame) -> DataFrame:
    """Each message of the three topics with the first reason it cannot be loaded, or null.

    The JSON kind of every schema field is computed once (``_k``); the
    reasons are then cheap comparisons on those kinds.
    """
    names = sorted({n for t in TOPICS for n, _ in TOPIC_FIELDS[t]})
    m = (messages.where(F.col("topic").isin(TOPICS))
         .withColumn("_doc", value_doc("value")))
    m = m.withColumn("_k", F.struct(*[_field_kind(F.col("_doc"), n).alias(n) for n in names]))

    def mismatch(topic):
        out = F.lit(False)
        for name, kind in TOPIC_FIELDS[topic]:
            k = F.col(f"_k.{name}")
            ok = k.isin(_INT_KINDS) if kind == "int" else (k == "STRING")
            out = out | (k.isNotNull() & (k != "VOID") & ~ok)
        return out

    any_mismatch = (F.when(F.col("topic") == TOPIC_SCHEDULE, mismatch(TOPIC_SCHEDULE))
                    .when(F.col("topic") == TOPIC_REALTIME, mismatch(TOPIC_REALTIME))
                    .otherwise(mismatch(TOPIC_DELAY)))
    train_kind = F.col("_k.trn_no")
    reason = (F.when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("not_utf8"))
              .when(F.col("_doc").isNull(), F.lit("not_json"))
              .when(any_mismatch, F.lit("type_mismatch"))
              .when(train_kind.isNull() | (train_kind == "VOID"), F.lit("no_train")))
    return m.withColumn("reason", reason).drop("_doc", "_k")


def _rows_where(flagged: DataFrame, keep: Column) -> DataFrame:
    # Selecting rows through a one-element generator instead of a filter: a
    # filter on ``reason`` would be pushed below the projection with the
    # JSON parse inlined into every field test, re-parsing each value dozens
    # of times.
    marker = F.explode(F.when(keep, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return flagged.select("*", marker.alias("_keep")).drop("_keep")


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be loaded faithfully, with the first reason."""
    flagged = quarantine_reason(messages)
    return _rows_where(flagged, F.col("reason").isNotNull())


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages safe to load downstream."""
    flagged = quarantine_reason(messages)
    return _rows_where(flagged, F.col("reason").isNull()).drop("reason")


def write_quarantine(messages: DataFrame, path: str) -> None:
    """Write bad messages with their raw value and reason to a quarantine table."""
    (bad_messages(messages).select("msg_offset", "topic", "topic_partition", "broker_ts",
                                   "value", "reason")
     .write.mode("overwrite").partitionBy("topic").parquet(path))


def message_lag(messages: DataFrame, threshold_s: float = 300.0) -> DataFrame:
    """Per topic: messages, those with a readable ``created_at``, late ones and the worst lag."""
    doc = F.try_parse_json(value_text("value"))
    created = iso_timestamp(F.try_variant_get(doc, "$.created_at", "string"))
    lag = F.timestamp_diff("MICROSECOND", created, F.col("broker_ts")) / 1e6
    m = messages.select("topic", lag.alias("lag"))
    return m.groupBy("topic").agg(
        F.count("*").alias("messages"), F.count("lag").alias("dated"),
        F.count_if(F.col("lag") > threshold_s).alias("late"), F.max("lag").alias("max_lag_s"))


def to_message(df: DataFrame, fields) -> Column:
    """One JSON object per row with exactly ``fields``; nulls kept as JSON null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def publish_json(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Write messages as JSON lines to a folder (the offline stand-in for a topic)."""
    df.select(F.col(value_col).alias("value")).write.mode("append").text(path)


def publish_dates(rows: DataFrame, fields: list[str], path: str, order: str) -> None:
    """Write each service date's messages to a folder of its own, ``run_ymd=<date>``, in the order of a column.

    A date's folder is replaced as a whole: publishing a date again, as after
    a crash before it was recorded, leaves each of its messages once.
    """
    msgs = rows.select("run_ymd", order, to_message(rows, fields).alias("value"))
    (msgs.repartitionByRange("run_ymd", order).sortWithinPartitions("run_ymd", order).select("run_ymd", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ymd").text(path))


def publish_kafka(df: DataFrame, topic: str, bootstrap_servers: str,
                  value_col: str = "value") -> None:
    """Publish unkeyed messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (df.select(F.col(value_col).cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).option("kafka.acks", "all").option("kafka.retries", "3").save())


# ------------------------------------------------------------ run functions ---

def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_messages(spark, tables_dir)


# Opening words of each board status text, in the order the states are tested.
STATUS_TEXT_PREFIXES = [("unknown", "시각 정보 없음"), ("waiting", "출발 "), ("closing", "곧 출발 (탑승 마감)"),
                        ("boarding", "곧 출발 ("), ("running", "운행 중 ("), ("arrived", "도착 완료 (")]


def status_code_of(text_col) -> Column:
    """The board state of a status text, from its fixed opening words; null if none fits."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    out = F.lit(None).cast("string")
    for code, prefix in reversed(STATUS_TEXT_PREFIXES):
        out = F.when(c.startswith(prefix), F.lit(code)).otherwise(out)
    return out


def status_mix(messages: DataFrame) -> DataFrame:
    """Per train number and poll day: board snapshots in each state.

    Realtime messages carry no service date; the day is the date of the
    producer's ``created_at``.  Snapshots without a readable time or train
    number are left out; replays count as snapshots of their own.
    """
    d = decode(messages, TOPIC_REALTIME)
    d = d.select("trn_no", iso_timestamp("created_at").cast("date").alias("poll_date"),
                 status_code_of("status").alias("state"))
    d = d.where(F.col("trn_no").isNotNull() & F.col("poll_date").isNotNull())
    return d.groupBy("trn_no", "poll_date").agg(
        F.count("*").alias("snapshots"),
        *[F.count_if(F.col("state") == code).alias(code) for code, _ in STATUS_TEXT_PREFIXES],
        F.count_if(F.col("state").isNull()).alias("unrecognised"))


def run_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_mix(_msgs(spark, tables_dir))


def run_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_messages(_msgs(spark, tables_dir))


def run_bad_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_messages(_msgs(spark, tables_dir)).select("msg_offset", "topic", "reason")


def run_message_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_lag(_msgs(spark, tables_dir))


def run_delay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decode(_msgs(spark, tables_dir), TOPIC_DELAY)
    dep = delay_minutes("plan_dep", "real_dep")
    arr = delay_minutes("plan_arr", "real_arr")
    return d.select("msg_offset", dep.alias("dep_delay_calc"), arr.alias("arr_delay_calc"),
                    (dep.eqNullSafe(F.col("dep_delay")) & arr.eqNullSafe(F.col("arr_delay")))
                    .alias("agrees"))


def run_delay_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = decode(_msgs(spark, tables_dir), TOPIC_DELAY)
    return d.select("msg_offset", delay_code("dep_delay").alias("dep_code"),
                    delay_label("dep_delay").alias("dep_label"),
                    delay_code("arr_delay").alias("arr_code"),
                    delay_label("arr_delay").alias("arr_label"))


def run_stamp_ingest_time(spark: SparkSession, tables_dir: str,
                          stamp: str = "2026-03-05 06:00:00+00:00", shift: bool = True,
                          zone: str = "Asia/Seoul") -> DataFrame:
    """Load-time stamp as zone-less wall time: UTC wall time, or the zone's when shifted."""
    d = decode(_msgs(spark, tables_dir), TOPIC_DELAY)
    instant = to_datetime(stamp)
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc)
    utc_wall = ntz_lit(instant.replace(tzinfo=None))
    created = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall) if shift else utc_wall
    return d.select("msg_offset", F.col("created_at").alias("producer_created_at"),
                    created.alias("created_at"))


def run_project_contract(spark: SparkSession, tables_dir: str,
                         stamp: str = "2026-03-05 06:00:00") -> DataFrame:
    d = with_ingest_time(decode(_msgs(spark, tables_dir), TOPIC_REALTIME), stamp)
    return d.select(*[n for n, _ in STATUS_FIELDS])


def run_topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    from railyard.plans.delay import DELAY_COLUMNS, run_delay_analysis
    rows = run_delay_analysis(spark, tables_dir)
    return rows.select("run_ymd", "trn_no", to_message(rows, DELAY_COLUMNS).alias("value"))


# ------------------------------------------- expected results as DuckDB SQL ---

def _sql_doc(v: str = "value") -> str:
    text = f"try(decode({v}))"
    return f"(CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN {text} END)"


def _sql_field(doc: str, name: str, kind: str) -> str:
    t = f"json_type({doc}, '$.{name}')"
    if kind == "int":
        return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') "
                f"THEN try_cast(json_extract({doc}, '$.{name}') AS INTEGER) END)")
    return f"(CASE WHEN {t} = 'VARCHAR' THEN json_extract_string({doc}, '$.{name}') END)"


def sql_decode(topic: str, keep: str = "msg_offset") -> str:
    """DuckDB decode of one topic's messages (created_at as sent)."""
    cols = ", ".join(f"{_sql_field('doc', n, k)} AS {n}" for n, k in TOPIC_FIELDS[topic])
    return (f"SELECT {keep}, {cols} FROM (SELECT *, {_sql_doc()} AS doc FROM topic_messages "
            f"WHERE topic = '{topic}')")


DECODE_MESSAGES_SQL = f"""
SELECT msg_offset, topic, {_sql_field('doc', 'trn_no', 'string')} AS trn_no,
       CASE WHEN topic <> 'train-realtime' THEN {_sql_field('doc', 'run_ymd', 'string')} END AS run_ymd,
       CASE WHEN topic = 'train-realtime' THEN {_sql_field('doc', 'progress_pct', 'int')} END AS progress_pct,
       CASE WHEN topic = 'train-delay' THEN {_sql_field('doc', 'arr_delay', 'int')} END AS arr_delay,
       doc IS NULL AS malformed
FROM (SELECT *, {_sql_doc()} AS doc FROM topic_messages
      WHERE topic IN ('train-schedule', 'train-realtime', 'train-delay'))
"""


def _sql_mismatch(topic: str) -> str:
    parts = []
    for name, kind in TOPIC_FIELDS[topic]:
        t = f"json_type(doc, '$.{name}')"
        ok = f"{t} IN ('BIGINT', 'UBIGINT')" if kind == "int" else f"{t} = 'VARCHAR'"
        parts.append(f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({ok}))")
    return "(" + " OR ".join(parts) + ")"


BAD_MESSAGE_QUARANTINE_SQL = f"""
WITH m AS (SELECT *, {_sql_doc()} AS doc FROM topic_messages
           WHERE topic IN ('train-schedule', 'train-realtime', 'train-delay')),
r AS (
  SELECT msg_offset, topic, CASE
    WHEN try(decode(value)) IS NULL THEN 'not_utf8'
    WHEN doc IS NULL THEN 'not_json'
    WHEN topic = 'train-schedule' AND {_sql_mismatch(TOPIC_SCHEDULE)} THEN 'type_mismatch'
    WHEN topic = 'train-realtime' AND {_sql_mismatch(TOPIC_REALTIME)} THEN 'type_mismatch'
    WHEN topic = 'train-delay' AND {_sql_mismatch(TOPIC_DELAY)} THEN 'type_mismatch'
    WHEN coalesce(json_type(doc, '$.trn_no'), 'NULL') = 'NULL' THEN 'no_train' END AS reason
  FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""

MESSAGE_LAG_SQL = r"""
WITH m AS (
  SELECT topic, broker_ts, json_extract_string(CASE WHEN json_valid(try(decode(value)))
                                              THEN try(decode(value)) END, '$.created_at') AS c
  FROM topic_messages),
t AS (
  SELECT topic, broker_ts, CASE WHEN regexp_matches(coalesce(c, ''),
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
      THEN try_cast(replace(c, 'T', ' ') AS TIMESTAMP) END AS created FROM m)
SELECT topic, count(*) AS messages, count(created) AS dated,
       count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(created)) / 1e6 > 300) AS late,
       max((epoch_us(broker_ts) - epoch_us(created)) / 1e6) AS max_lag_s
FROM t GROUP BY topic
"""

DELAY_MINUTES_SQL = f"""
WITH d AS ({sql_decode(TOPIC_DELAY)}),
c AS (SELECT msg_offset, dep_delay, arr_delay, {sql_delay_minutes('plan_dep', 'real_dep')} AS dep_delay_calc,
             {sql_delay_minutes('plan_arr', 'real_arr')} AS arr_delay_calc FROM d)
SELECT msg_offset, dep_delay_calc, arr_delay_calc,
       dep_delay_calc IS NOT DISTINCT FROM dep_delay AND arr_delay_calc IS NOT DISTINCT FROM arr_delay AS agrees
FROM c
"""

DELAY_BANDS_SQL = f"""
WITH d AS ({sql_decode(TOPIC_DELAY)})
SELECT msg_offset, {sql_delay_code('dep_delay')} AS dep_code, {sql_delay_label('dep_delay')} AS dep_label,
       {sql_delay_code('arr_delay')} AS arr_code, {sql_delay_label('arr_delay')} AS arr_label
FROM d
"""

STAMP_INGEST_TIME_SQL = f"""
WITH d AS ({sql_decode(TOPIC_DELAY)})
SELECT msg_offset, created_at AS producer_created_at, TIMESTAMP '2026-03-05 15:00:00' AS created_at FROM d
"""

PROJECT_CONTRACT_SQL = f"""
SELECT trn_no, dptre_stn_nm, arvl_stn_nm, plan_dep, plan_arr, status, progress_pct, data_type,
       TIMESTAMP '2026-03-05 06:00:00' AS created_at
FROM ({sql_decode(TOPIC_REALTIME)})
"""


def _sql_topic_sink() -> str:
    from railyard.plans.delay import DELAY_COLUMNS, DELAY_ROWS_CTE
    fields = ", ".join(f"'{c}': {c}" for c in DELAY_COLUMNS)
    return (f"WITH {DELAY_ROWS_CTE} SELECT run_ymd, trn_no, "
            f"CAST(to_json({{{fields}}}) AS VARCHAR) AS value FROM delays")


TOPIC_SINK_SQL = _sql_topic_sink()


def _sql_status_code(e: str) -> str:
    parts = " ".join(f"WHEN starts_with({e}, '{prefix}') THEN '{code}'"
                     for code, prefix in STATUS_TEXT_PREFIXES)
    return f"(CASE {parts} END)"


STATUS_MIX_SQL = f"""
WITH d AS ({sql_decode(TOPIC_REALTIME)}),
t AS (SELECT trn_no, CAST(CASE WHEN regexp_matches(coalesce(created_at, ''),
                   '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
                   THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS DATE) AS poll_date,
             {_sql_status_code('status')} AS state FROM d)
SELECT trn_no, poll_date, count(*) AS snapshots,
       {", ".join(f"count(*) FILTER (WHERE state = '{c}') AS {c}" for c, _ in STATUS_TEXT_PREFIXES)},
       count(*) FILTER (WHERE state IS NULL) AS unrecognised
FROM t WHERE trn_no IS NOT NULL AND poll_date IS NOT NULL GROUP BY trn_no, poll_date
"""
