"""Landed API response pages: items, paging, audit and typed ingest.

A fetch (``request_id``) lands one row per response page.  The body is
normally ``{"response": {"header": {...}, "body": {"totalCount", "items":
{"item": [...]}}}}`` but ``item`` may be a lone object, ``items`` may be
``""``, and bodies may be XML, plain text or cut off.  Bodies are parsed
once with ``try_parse_json`` into a VARIANT, so a cut-off body yields
nothing rather than a lenient partial read, and item types are checked
without Python.

The paging rule (a fetch reads pages 1, 2, ... until a page is missing or
empty, the running item count reaches that page's ``totalCount``, or the
page cap is hit) becomes window arithmetic per ``request_id``.  Feed order
becomes data: every item carries ``(page_no, item_pos)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.sources.partitioned import gather
from railyard.sources.tables import landed_pages

PAGE_CAP = 10
# Page-size stride used to turn (page_no, item_pos) into one feed position.
FEED_STRIDE = 100000
# Server message reported when an empty page's message cannot be read.
UNKNOWN_MESSAGE = "알수없음"
ENDPOINT_PLAN = "runPlan"
ENDPOINT_STOPS = "runInfo"

PLAN_ITEM_FIELDS = ["run_ymd", "trn_no", "dptre_stn_cd", "dptre_stn_nm", "arvl_stn_cd",
                    "arvl_stn_nm", "trn_plan_dptre_dt", "trn_plan_arvl_dt"]
STOP_ITEM_FIELDS = ["mrnt_nm", "stn_nm", "stop_se_nm", "trn_dptre_dt", "trn_arvl_dt"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages landed twice identically count once."""
    return pages.dropDuplicates(["request_id", "page_no"])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the body parsed once (``doc``) and their item array (``arr``).

    The body column is kept (Catalyst drops it wherever it is not used).
    """
    doc = F.try_parse_json("body")
    item = F.try_variant_get(doc, "$.response.body.items.item", "variant")
    kind = F.schema_of_variant(item)
    arr = (F.when(kind.startswith("ARRAY"), F.try_variant_get(item, "$", "array<variant>"))
           .when(kind.startswith("OBJECT"), F.array(item)))
    return (pages
            .withColumn("doc", doc)
            .withColumn("arr", arr))


def _item_text(field: str):
    v = F.try_variant_get("item", f"$.{field}", "variant")
    kind = F.schema_of_variant(v)
    # Text of the field: strings as they are, numbers and booleans as their
    # JSON text, JSON null or absent as null.
    return (F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def _raw_item_texts():
    """The item array's elements as their original JSON text (key order kept).

    Only evaluated for bodies that parsed as JSON, so the lenient path
    reader never sees a cut-off body.
    """
    raw = F.get_json_object("body", "$.response.body.items.item")
    kind = F.schema_of_variant(F.try_variant_get("doc", "$.response.body.items.item", "variant"))
    return (F.when(kind.startswith("ARRAY"), F.from_json(raw, "array<string>"))
            .when(kind.startswith("OBJECT"), F.array(raw)))


def page_items(pages: DataFrame, fields=("run_ymd", "trn_no")) -> DataFrame:
    """One row per item object of each distinct page, ``item_pos`` 1-based in the list.

    ``item_json`` is the item object's own JSON text, as the server sent it
    (compact, key order kept).
    """
    parsed = parsed_pages(distinct_pages(pages)).withColumn("texts", _raw_item_texts())
    items = (parsed.select("request_id", "page_no",
                           F.posexplode(F.arrays_zip(F.col("arr").alias("item"),
                                                     F.col("texts").alias("text")))
                           .alias("pos", "z"))
             .select("request_id", "page_no", "pos", "z.item", "z.text")
             .where(F.schema_of_variant("item").startswith("OBJECT")))
    return items.select("request_id", "page_no", (F.col("pos") + 1).cast("int").alias("item_pos"),
                        *[_item_text(f).alias(f) for f in fields],
                        F.col("text").alias("item_json"))


def page_totals(pages: DataFrame) -> DataFrame:
    """Per distinct page: item objects, ``totalCount`` (0 when absent or not a number),
    the server message, and the parsed item array ``arr``.

    Bodies are parsed where they are read; only what came of them is moved,
    once, to bring the pages of a request together.
    """
    parsed = parsed_pages(pages)
    # array_size gives null for a missing array whatever the legacy size setting.
    n_items = F.array_size(F.filter("arr", lambda x: F.schema_of_variant(x).startswith("OBJECT")))
    tv = F.try_variant_get("doc", "$.response.body.totalCount", "variant")
    tkind = F.schema_of_variant(tv)
    # A JSON integer, or a string holding one; anything else counts as 0.
    total = F.coalesce(
        F.when(tkind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
               F.try_variant_get(tv, "$", "bigint"))
        .when(tkind == "STRING", F.try_variant_get(tv, "$", "string").try_cast("bigint")),
        F.lit(0)).cast("bigint")
    msg = F.try_variant_get("doc", "$.response.header.resultMsg", "string")
    read = parsed.select("request_id", "page_no", "endpoint", "run_ymd", "trn_no", "fetched_at",
                         "http_status", F.coalesce(n_items, F.lit(0)).cast("int").alias("items"),
                         total.alias("total_count"), msg.alias("result_msg"),
                         F.col("doc").isNull().alias("unreadable"), "arr")
    return distinct_pages(read.repartition("request_id"))


def paging_state(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Every distinct page with ``kept`` and ``running_count`` under the paging rule.

    One window per ``request_id``.  The parsed item array rides along, so
    ingest explodes the kept pages' items without parsing bodies again or
    joining items back to pages; reports that do not need it prune it away.
    """
    t = page_totals(pages)
    order = Window.partitionBy("request_id").orderBy("page_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A fetch's parameters are those of its first page that carries them.
    t = t.withColumns({c: F.first(c, ignorenulls=True).over(whole)
                       for c in ("endpoint", "run_ymd", "trn_no")})
    t = t.withColumns({
        "running_count": F.sum("items").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "gapless": F.col("page_no") == F.row_number().over(order),
    })
    bad = (F.col("items") == 0) | ~F.col("gapless")
    stop_after = (F.col("running_count") >= F.col("total_count")) | (F.col("page_no") >= cap)
    t = t.withColumns({"bad": bad, "stop_after": stop_after})
    blocked = F.max((F.col("bad") | F.col("stop_after")).cast("int")).over(before)
    return t.withColumn("kept", ~F.col("bad") & (F.coalesce(blocked, F.lit(0)) == 0))


def assemble_pages(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """The pages each fetch keeps, with items, running count and the page's total."""
    s = paging_state(pages, cap).drop("arr")
    return s.where("kept").select("request_id", "page_no", "items",
                                  F.col("running_count").cast("bigint"), "total_count")


def page_audit(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Per fetch: pages landed and kept, rows against the server's total, and why it ended."""
    s = paging_state(pages, cap).drop("arr")
    # The page after the last kept one decides how the fetch ended.
    kept = s.groupBy("request_id").agg(
        F.count_if("kept").cast("int").alias("pages_kept"),
        F.sum(F.when(F.col("kept"), F.col("items"))).cast("bigint").alias("rows_collected"),
        F.max_by(F.when(F.col("kept"), F.col("total_count")),
                 F.when(F.col("kept"), F.col("page_no"))).alias("total_count"),
        F.max_by(F.when(F.col("kept"), F.col("stop_after")),
                 F.when(F.col("kept"), F.col("page_no"))).alias("stopped"),
        F.countDistinct("page_no").cast("int").alias("pages_landed"),
        F.first("endpoint").alias("endpoint"), F.first("run_ymd").alias("run_ymd"),
        F.first("trn_no").alias("trn_no"))
    nxt = s.select(F.col("request_id").alias("next_request"), F.col("page_no").alias("next_page"),
                   F.coalesce("result_msg", F.lit(UNKNOWN_MESSAGE)).alias("next_msg"))
    a = kept.join(nxt, (F.col("request_id") == F.col("next_request"))
                  & (F.col("next_page") == F.col("pages_kept") + 1), "left")
    rows = F.coalesce("rows_collected", F.lit(0)).cast("bigint")
    ended_empty = ~F.coalesce(F.col("stopped"), F.lit(False))
    return a.select(
        "request_id", "endpoint", "run_ymd", "trn_no", "pages_landed", "pages_kept",
        rows.alias("rows_collected"), "total_count",
        ((F.col("pages_kept") == cap) & (rows < F.col("total_count"))).alias("cap_hit"),
        F.coalesce(rows < F.col("total_count"), F.lit(False)).alias("short"),
        F.when(ended_empty, F.coalesce("next_msg", F.lit(UNKNOWN_MESSAGE))).alias("end_msg"))


def _latest_fetch(kept: DataFrame, key: list[str]) -> DataFrame:
    """The one fetch per ``key`` whose page 1 landed last (ties: higher request_id),
    among fetches that kept at least one item."""
    firsts = kept.where(F.col("page_no") == 1).select("request_id", "fetched_at", *key)
    best = firsts.groupBy(*key).agg(
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id"))
    return best.select("request_id")


def _kept_items(pages: DataFrame, endpoint: str, key: list[str], fields, cap: int) -> DataFrame:
    s = paging_state(pages.where(F.col("endpoint") == endpoint), cap)
    kept = s.where("kept")
    chosen = kept.join(_latest_fetch(kept, key), "request_id", "left_semi")
    items = (chosen.select("request_id", "page_no", *key,
                           F.posexplode("arr").alias("pos", "item"))
             .where(F.schema_of_variant("item").startswith("OBJECT")))
    return items.select("request_id", "page_no", *key,
                        (F.col("pos") + 1).cast("int").alias("item_pos"),
                        *[_item_text(f).alias(f"item_{f}") for f in fields])


def plan_ingest(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Typed timetable rows with feed order from the latest fetch of each service date."""
    items = _kept_items(pages, ENDPOINT_PLAN, ["run_ymd"], PLAN_ITEM_FIELDS, cap)
    src_seq = ((F.col("page_no") - 1).cast("bigint") * FEED_STRIDE + F.col("item_pos"))
    return items.select("request_id", "page_no", "item_pos", src_seq.alias("src_seq"),
                        *[F.col(f"item_{f}").alias(f) for f in PLAN_ITEM_FIELDS])


def stop_ingest(pages: DataFrame, cap: int = PAGE_CAP) -> DataFrame:
    """Typed stop rows with an explicit ``stop_seq`` from the latest fetch of each run."""
    items = _kept_items(pages, ENDPOINT_STOPS, ["run_ymd", "trn_no"], STOP_ITEM_FIELDS, cap)
    w = Window.partitionBy("request_id").orderBy("page_no", "item_pos")
    return items.select("run_ymd", "trn_no", F.row_number().over(w).cast("int").alias("stop_seq"),
                        *[F.col(f"item_{f}").alias(f) for f in STOP_ITEM_FIELDS])


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a usable response, with their request and a reason."""
    doc = F.try_parse_json("body")
    has_response = F.schema_of_variant(F.try_variant_get(doc, "$.response", "variant")) \
        .startswith("OBJECT")
    reason = (F.when(doc.isNull(), F.lit("not_json"))
              .when(~F.coalesce(has_response, F.lit(False)), F.lit("no_response")))
    return (distinct_pages(pages)
            .select("request_id", "page_no", "endpoint", "run_ymd", "trn_no", "http_status",
                    "body", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_by_date(df: DataFrame, path: str, partition_col: str = "run_ymd") -> None:
    """Overwrite only the service-date partitions present in ``df``; a rerun gives the same table."""
    (gather(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


# ------------------------------------------------------------ run functions ---

def run_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_items(landed_pages(spark, tables_dir))


def run_assemble_pages(spark: SparkSession, tables_dir: str, cap: int = PAGE_CAP) -> DataFrame:
    return assemble_pages(landed_pages(spark, tables_dir), cap)


def run_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_audit(landed_pages(spark, tables_dir))


def run_plan_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_ingest(landed_pages(spark, tables_dir))


def run_stop_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_ingest(landed_pages(spark, tables_dir))


# ------------------------------------------- expected results as DuckDB SQL ---

# Distinct pages with their item objects, total, message and paging state.
PAGING_CTE = """
pg0 AS (SELECT DISTINCT ON (request_id, page_no) * FROM landed_pages ORDER BY request_id, page_no),
rq AS (SELECT request_id, arg_min(endpoint, page_no) FILTER (WHERE endpoint IS NOT NULL) AS endpoint,
              arg_min(run_ymd, page_no) FILTER (WHERE run_ymd IS NOT NULL) AS run_ymd,
              arg_min(trn_no, page_no) FILTER (WHERE trn_no IS NOT NULL) AS trn_no
       FROM pg0 GROUP BY request_id),
pg AS (SELECT pg0.request_id, pg0.page_no, rq.endpoint, rq.run_ymd, rq.trn_no, pg0.fetched_at, pg0.body
       FROM pg0 JOIN rq USING (request_id)),
p AS (SELECT request_id, page_no, endpoint, run_ymd, trn_no, fetched_at,
             CASE WHEN json_valid(body) THEN body END AS doc FROM pg),
q AS (SELECT *, json_extract(doc, '$.response.body.items.item') AS it,
             json_type(doc, '$.response.body.totalCount') AS tt,
             json_extract_string(doc, '$.response.header.resultMsg') AS result_msg FROM p),
r AS (SELECT *, CASE json_type(it) WHEN 'ARRAY' THEN it WHEN 'OBJECT' THEN json_array(it) END AS arr,
             CASE WHEN tt IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(doc, '$.response.body.totalCount') AS BIGINT)
                  WHEN tt = 'VARCHAR' THEN coalesce(try_cast(trim(json_extract_string(doc, '$.response.body.totalCount')) AS BIGINT), 0)
                  ELSE 0 END AS total_count FROM q),
s AS (SELECT *, CAST(coalesce(len(list_filter(CAST(arr AS JSON[]), lambda x: json_type(x) = 'OBJECT')), 0) AS INTEGER) AS items
      FROM r),
w AS (SELECT *, sum(items) OVER (PARTITION BY request_id ORDER BY page_no) AS running_count,
             page_no = row_number() OVER (PARTITION BY request_id ORDER BY page_no) AS gapless FROM s),
x AS (SELECT *, items = 0 OR NOT gapless AS bad,
             running_count >= total_count OR page_no >= 10 AS stop_after FROM w),
paging AS (
  SELECT *, NOT bad AND coalesce(max(CASE WHEN bad OR stop_after THEN 1 ELSE 0 END) OVER (
                PARTITION BY request_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS kept
  FROM x)
"""

ASSEMBLE_PAGES_SQL = f"""
WITH {PAGING_CTE}
SELECT request_id, page_no, items, CAST(running_count AS BIGINT) AS running_count, total_count
FROM paging WHERE kept
"""

PAGE_AUDIT_SQL = f"""
WITH {PAGING_CTE},
a AS (
  SELECT request_id, any_value(endpoint) AS endpoint, any_value(run_ymd) AS run_ymd, any_value(trn_no) AS trn_no,
         CAST(count(DISTINCT page_no) AS INTEGER) AS pages_landed,
         CAST(count(*) FILTER (WHERE kept) AS INTEGER) AS pages_kept,
         CAST(coalesce(sum(items) FILTER (WHERE kept), 0) AS BIGINT) AS rows_collected,
         arg_max(total_count, page_no) FILTER (WHERE kept) AS total_count,
         arg_max(stop_after, page_no) FILTER (WHERE kept) AS stopped
  FROM paging GROUP BY request_id)
SELECT a.request_id, a.endpoint, a.run_ymd, a.trn_no, pages_landed, pages_kept, rows_collected,
       a.total_count, pages_kept = 10 AND rows_collected < a.total_count AS cap_hit,
       coalesce(rows_collected < a.total_count, false) AS short,
       CASE WHEN NOT coalesce(stopped, false) THEN coalesce(n.result_msg, '알수없음') END AS end_msg
FROM a LEFT JOIN paging n ON n.request_id = a.request_id AND n.page_no = a.pages_kept + 1
"""

_KEPT_ITEMS = """
k AS (SELECT * FROM paging WHERE kept),
items AS (
  SELECT request_id, page_no, endpoint, run_ymd AS req_ymd, trn_no AS req_trn, fetched_at, i + 1 AS item_pos,
         arr->>('$[' || i || ']') AS item_text, json_extract(arr, '$[' || i || ']') AS item
  FROM k, range(CAST(json_array_length(arr) AS BIGINT)) t(i)),
objs AS (SELECT * FROM items WHERE json_type(item) = 'OBJECT')
"""


def _sql_item(field: str) -> str:
    return (f"CASE WHEN json_type(item, '$.{field}') IN ('NULL') OR json_type(item, '$.{field}') IS NULL "
            f"THEN NULL ELSE json_extract_string(item, '$.{field}') END")


STOP_INGEST_SQL = f"""
WITH {PAGING_CTE}, {_KEPT_ITEMS},
firsts AS (SELECT request_id, run_ymd, trn_no, fetched_at FROM k WHERE page_no = 1 AND endpoint = 'runInfo'),
chosen AS (SELECT arg_max(request_id, (fetched_at, request_id)) AS request_id FROM firsts GROUP BY run_ymd, trn_no)
SELECT req_ymd AS run_ymd, req_trn AS trn_no,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY page_no, item_pos) AS INTEGER) AS stop_seq,
       {", ".join(f"{_sql_item(f)} AS {f}" for f in STOP_ITEM_FIELDS)}
FROM objs WHERE request_id IN (SELECT request_id FROM chosen)
"""

PLAN_INGEST_SQL = f"""
WITH {PAGING_CTE}, {_KEPT_ITEMS},
firsts AS (SELECT request_id, run_ymd, fetched_at FROM k WHERE page_no = 1 AND endpoint = 'runPlan'),
chosen AS (SELECT arg_max(request_id, (fetched_at, request_id)) AS request_id FROM firsts GROUP BY run_ymd)
SELECT request_id, page_no, CAST(item_pos AS INTEGER) AS item_pos,
       CAST((page_no - 1) * 100000 + item_pos AS BIGINT) AS src_seq,
       {", ".join(f"{_sql_item(f)} AS {f}" for f in PLAN_ITEM_FIELDS)}
FROM objs WHERE request_id IN (SELECT request_id FROM chosen)
"""

PAGE_ITEMS_SQL = """
WITH pg AS (SELECT DISTINCT ON (request_id, page_no) * FROM landed_pages ORDER BY request_id, page_no),
q AS (SELECT request_id, page_no,
             json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.items.item') AS it FROM pg),
r AS (SELECT *, CASE json_type(it) WHEN 'ARRAY' THEN it WHEN 'OBJECT' THEN json_array(it) END AS arr FROM q),
i AS (SELECT request_id, page_no, CAST(i + 1 AS INTEGER) AS item_pos, json_extract(arr, '$[' || i || ']') AS item
      FROM r, range(CAST(json_array_length(arr) AS BIGINT)) t(i))
SELECT request_id, page_no, item_pos,
       CASE WHEN coalesce(json_type(item, '$.run_ymd'), 'NULL') = 'NULL' THEN NULL
            ELSE json_extract_string(item, '$.run_ymd') END AS run_ymd,
       CASE WHEN coalesce(json_type(item, '$.trn_no'), 'NULL') = 'NULL' THEN NULL
            ELSE json_extract_string(item, '$.trn_no') END AS trn_no,
       CAST(item AS VARCHAR) AS item_json
FROM i WHERE json_type(item) = 'OBJECT'
"""
