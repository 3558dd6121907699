"""Jobs over the recorded loan message feed: decoding, end markers, stream cleaning and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lendwise.jobs.sql_fragments import (
    CLEAN_CTE, CLEANING_LOOKUP_PART, EDGE_WS, ENCODING_LOOKUP_PART, RAW_CTE, SERVING_LEVEL_SQL, indicator_sql,
    installment_sql, issue_date_sql, length_sql, letter_sql, log_sql,
)
from lendwise.plans import cleaning, serving
from lendwise.plans.transform import fit_encoding_lookup, fixed_indicators, tidy_sources
from lendwise.sources.files import read_loans, read_table
from lendwise.streaming import decode
from lendwise.streaming.clean import fill_from_history, fit_fill_statistics, lookup_mapped
from lendwise.streaming.ingest import IngestPaths, run_ingest, table_feed
from lendwise.workspace import Workspace

FEED = "loan_messages"


def _decoded(spark: SparkSession, directory: str) -> DataFrame:
    return decode.decode_feed(read_table(spark, directory, FEED))


def loan_stream_decode(spark: SparkSession, directory: str) -> DataFrame:
    """Typed loan rows of the feed's JSON messages before each partition's end marker."""
    return _decoded(spark, directory)


def loan_stream_until_eof(spark: SparkSession, directory: str) -> DataFrame:
    """Where each feed partition ends, and its data and broken messages before the end."""
    return decode.feed_ends(read_table(spark, directory, FEED))


def stream_fill_statistics(spark: SparkSession, directory: str) -> DataFrame:
    """Fill values for streamed loans: clean title mode, length mode and mean rate."""
    clean = cleaning.clean(read_loans(spark, directory), Workspace(spark, name="fill-stats"))
    s = fit_fill_statistics(clean)
    return spark.createDataFrame([(s.emp_title_mode, s.emp_length_mode, s.int_rate_mean)],
                                 "emp_title_mode string, emp_length_mode int, int_rate_mean double")


def stream_impute_from_history(spark: SparkSession, directory: str) -> DataFrame:
    """Streamed loans with titles, lengths, rates and joint incomes filled from batch statistics."""
    clean = cleaning.clean(read_loans(spark, directory), Workspace(spark, name="stream-impute"))
    filled = fill_from_history(_decoded(spark, directory), fit_fill_statistics(clean))
    return filled.select("kafka_partition", "kafka_offset", "loan_id", "emp_title", "emp_length", "int_rate",
                         "annual_inc_joint")


def stream_one_hot_fixed(spark: SparkSession, directory: str) -> DataFrame:
    """The serving table's 25 fixed indicators for each streamed loan."""
    df = tidy_sources(_decoded(spark, directory))
    return df.select("kafka_partition", "kafka_offset", *fixed_indicators())


def stream_lookup_codes(spark: SparkSession, directory: str) -> DataFrame:
    """Label codes and in-place recodes of streamed loans from the batch lookup."""
    ws = Workspace(spark, name="stream-lookup")
    lookup = ws.materialize(fit_encoding_lookup(read_loans(spark, directory)), "encoding_lookup")
    return lookup_mapped(_decoded(spark, directory), lookup)


def stream_new_loans(spark: SparkSession, directory: str) -> DataFrame:
    """Loan ids in the feed that the extract lacks, with first delivery and delivery count."""
    decoded = _decoded(spark, directory).where(F.col("loan_id").isNotNull())
    firsts = decoded.groupBy("loan_id").agg(
        F.min(F.struct("kafka_partition", "kafka_offset")).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    known = read_loans(spark, directory).select("loan_id")
    return firsts.join(known, "loan_id", "left_anti").select(
        "loan_id", "first.kafka_partition", "first.kafka_offset", "deliveries")


def _ingest(spark: SparkSession, directory: str, capture: bool) -> tuple[Workspace, IngestPaths]:
    ws = Workspace(spark, name="ingest")
    serving_dir = ws.path("serving")
    serving.bootstrap(spark, read_loans(spark, directory), serving_dir, ws)
    stats, lookup = serving.read_fill_statistics(spark, serving_dir), serving.read_lookup(spark, serving_dir)
    paths = IngestPaths(serving_dir, ws.path("stream-state"), ws.path("capture") if capture else None)
    run_ingest(table_feed(spark, directory, FEED), stats, lookup, paths, ws.path("checkpoints", "ingest"))
    return ws, paths


def loan_stream_ingest(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the feed into the serving table; returns the rows the stream appended."""
    _, paths = _ingest(spark, directory, capture=False)
    table = spark.read.parquet(serving.table_path(paths.serving_dir))
    return table.where(F.col(serving.BATCH_COLUMN) != serving.LOADED_BATCH).select(*serving.SERVING_COLUMNS)


def loan_stream_capture(spark: SparkSession, directory: str) -> DataFrame:
    """Stream with raw and cleaned capture tables; counts of received, decoded and appended messages."""
    _, paths = _ingest(spark, directory, capture=True)
    base = paths.capture_dir.rstrip("/")
    raw = spark.read.parquet(f"{base}/raw")
    parsed = decode.parse_payload(raw)
    appended = spark.read.parquet(serving.table_path(paths.serving_dir)).where(
        F.col(serving.BATCH_COLUMN) != serving.LOADED_BATCH)
    counts = parsed.agg(F.count(F.lit(1)).alias("messages_received"),
                        F.count_if("is_object").alias("loans_decoded"))
    return counts.select("messages_received", "loans_decoded",
                         F.lit(appended.count()).cast("long").alias("loans_appended"))


def loan_feed_quarantine(spark: SparkSession, directory: str, name: str = "loan_feed_files") -> DataFrame:
    """Feed messages that yield no loan, with the reason, kept in a table so that senders can correct them.

    The feed arrives as numbered files that may repeat messages; a message counts in its first file, and a
    partition ends at its first marker by file and offset.
    """
    ws = Workspace(spark, name="quarantine")
    feed = spark.readStream.schema(read_table(spark, directory, name).schema).parquet(
        f"{directory.rstrip('/')}/{name}*.parquet")
    (feed.writeStream.format("parquet").option("path", ws.path("received"))
     .option("checkpointLocation", ws.path("checkpoint")).trigger(availableNow=True).start().awaitTermination())
    place = F.struct("file_no", "kafka_offset")
    message = ["kafka_partition", "kafka_offset"]
    received = (spark.read.parquet(ws.path("received")).groupBy(*message)
                .agg(F.min(F.struct("file_no", "msg_value")).alias("first")).select(*message, "first.*"))
    parsed = decode.parse_payload(received).withColumn("reason", decode.rejection_reason())
    ends = parsed.where("is_marker").groupBy("kafka_partition").agg(F.min(place).alias("end"))
    # one row per feed partition: bounded by the topic layout
    before = parsed.join(F.broadcast(ends), "kafka_partition", "left").where(
        ~F.col("is_marker") & (F.col("end").isNull() | (place < F.col("end"))))
    return ws.materialize(before.where("reason IS NOT NULL").select(*message, "file_no", "msg_value", "reason"), "quarantine")


# DuckDB statements of what each job returns. Bare NaN is not JSON, so it is
# rewritten to null before parsing, which is how the decoder reads it.

def _typed_sql() -> str:
    from lendwise.schema import MESSAGE_NAMES, RAW_FIELDS

    cols = []
    for name, dtype in RAW_FIELDS:
        t = f"""json_extract_string(ov, '$."{MESSAGE_NAMES[name]}"')"""
        kind = dtype.simpleString()
        if kind == "bigint":
            expr = (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
                    f"WHEN TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) THEN CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END")
        elif kind == "double":
            expr = f"CASE WHEN isnan(TRY_CAST({t} AS DOUBLE)) THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END"
        elif kind == "boolean":
            expr = f"CASE {t} WHEN 'true' THEN true WHEN 'false' THEN false END"
        else:
            expr = t
        cols.append(f"{expr} AS {name}")
    return ",\n    ".join(cols)


FEED_CTE = f"""m AS (SELECT *, regexp_replace(msg_value, ':\\s*NaN\\s*([,}}])', ': null\\1', 'g') AS v FROM loan_messages),
f AS (SELECT *, coalesce(trim(msg_value, {EDGE_WS}) = '"EOF"', false) AS is_marker,
        CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_object FROM m),
e AS (SELECT kafka_partition, min(kafka_offset) AS end_offset FROM f WHERE is_marker GROUP BY 1),
k AS (SELECT f.*, e.end_offset FROM f LEFT JOIN e USING (kafka_partition)
      WHERE e.end_offset IS NULL OR f.kafka_offset < e.end_offset),
decoded AS (SELECT kafka_partition, kafka_offset, kafka_ts,
    {_typed_sql()}
  FROM (SELECT *, CASE WHEN is_object THEN v END AS ov FROM k) WHERE is_object)"""

LOAN_STREAM_DECODE_SQL = f"WITH {FEED_CTE} SELECT * FROM decoded"

LOAN_STREAM_UNTIL_EOF_SQL = f"""WITH {FEED_CTE},
p AS (SELECT DISTINCT kafka_partition FROM f),
c AS (SELECT kafka_partition, count(*) FILTER (WHERE is_object) AS data_messages,
        count(*) FILTER (WHERE NOT is_object AND NOT is_marker) AS invalid_messages FROM k GROUP BY 1)
SELECT p.kafka_partition, e.end_offset, coalesce(c.data_messages, 0) AS data_messages,
  coalesce(c.invalid_messages, 0) AS invalid_messages
FROM p LEFT JOIN e ON p.kafka_partition = e.kafka_partition LEFT JOIN c ON p.kafka_partition = c.kafka_partition"""

_STATS_CTE = f"""{CLEAN_CTE},
stats AS (SELECT
  (SELECT emp_title FROM (SELECT emp_title, count(*) AS n FROM clean WHERE emp_title IS NOT NULL GROUP BY 1)
     ORDER BY n DESC, emp_title LIMIT 1) AS emp_title_mode,
  (SELECT emp_length FROM (SELECT emp_length, count(*) AS n FROM clean WHERE emp_length IS NOT NULL GROUP BY 1)
     ORDER BY n DESC, emp_length LIMIT 1) AS emp_length_mode,
  (SELECT avg(int_rate) FROM clean) AS int_rate_mean)"""

STREAM_FILL_STATISTICS_SQL = f"WITH {_STATS_CTE} SELECT * FROM stats"

STREAM_IMPUTE_FROM_HISTORY_SQL = f"""WITH {_STATS_CTE}, {FEED_CTE}
SELECT kafka_partition, kafka_offset, loan_id,
  coalesce(trim(lower(emp_title), {EDGE_WS}), stats.emp_title_mode) AS emp_title,
  coalesce({length_sql('emp_length', 0)}, stats.emp_length_mode) AS emp_length,
  coalesce(int_rate, stats.int_rate_mean) AS int_rate, coalesce(annual_inc_joint, annual_inc) AS annual_inc_joint
FROM decoded, stats"""

_TIDY_SOURCES = f"""CASE WHEN trim(upper(home_ownership), {EDGE_WS}) = 'ANY' THEN 'OTHER' ELSE trim(upper(home_ownership), {EDGE_WS}) END AS home_ownership,
    verification_status, purpose, loan_status,
    CASE WHEN trim(lower(type), {EDGE_WS}) = 'joint app' THEN 'joint' ELSE trim(lower(type), {EDGE_WS}) END AS type"""

_INDICATORS = ", ".join(f"{indicator_sql(src, lvl)} AS {src}_{lvl}" for src, lvls in SERVING_LEVEL_SQL.items()
                        for lvl in lvls)

STREAM_ONE_HOT_FIXED_SQL = f"""WITH {FEED_CTE}, s AS (SELECT kafka_partition, kafka_offset, {_TIDY_SOURCES} FROM decoded)
SELECT kafka_partition, kafka_offset, {_INDICATORS} FROM s"""

_LOOKUP_CTE = RAW_CTE + ",\n" + CLEANING_LOOKUP_PART + ",\n" + ENCODING_LOOKUP_PART

STREAM_LOOKUP_CODES_SQL = f"""WITH {_LOOKUP_CTE}, {FEED_CTE}
SELECT d.kafka_partition, d.kafka_offset,
  CAST(coalesce(TRY_CAST(a.imputed AS INTEGER), -1) AS INTEGER) AS addr_state_encoded,
  CAST(coalesce(TRY_CAST(s.imputed AS INTEGER), -1) AS INTEGER) AS state_encoded,
  CAST(coalesce(TRY_CAST(l.imputed AS INTEGER), -1) AS INTEGER) AS letter_grade_encoded,
  coalesce(el.imputed, d.emp_length) AS emp_length_mapped,
  coalesce(ho.imputed, trim(upper(d.home_ownership), {EDGE_WS})) AS home_ownership_mapped
FROM decoded d
LEFT JOIN encoding_lookup a ON a."column" = 'addr_state' AND a.original = d.addr_state
LEFT JOIN encoding_lookup s ON s."column" = 'state' AND s.original = d.state
LEFT JOIN encoding_lookup l ON l."column" = 'letter_grade' AND l.original = {letter_sql('d.grade')}
LEFT JOIN encoding_lookup el ON el."column" = 'emp_length' AND el.original = d.emp_length
LEFT JOIN encoding_lookup ho ON ho."column" = 'home_ownership' AND ho.original = trim(upper(d.home_ownership), {EDGE_WS})"""

STREAM_NEW_LOANS_SQL = f"""WITH {FEED_CTE}
SELECT loan_id, arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS kafka_partition,
  arg_min(kafka_offset, (kafka_partition, kafka_offset)) AS kafka_offset, count(*) AS deliveries
FROM decoded WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan_extract WHERE loan_id IS NOT NULL)
GROUP BY 1"""

LOAN_STREAM_INGEST_SQL = f"""WITH {_STATS_CTE}, {CLEANING_LOOKUP_PART}, {ENCODING_LOOKUP_PART}, {FEED_CTE},
t AS (SELECT kafka_partition, kafka_offset, loan_id, customer_id,
    coalesce(trim(lower(emp_title), {EDGE_WS}), stats.emp_title_mode) AS emp_title,
    coalesce({length_sql('emp_length', 0)}, stats.emp_length_mode) AS emp_length,
    {_TIDY_SOURCES.replace("verification_status, purpose, loan_status,", "verification_status, purpose, loan_status, description,")},
    annual_inc, coalesce(annual_inc_joint, annual_inc) AS annual_inc_joint, zip_code, addr_state, avg_cur_bal, tot_cur_bal,
    loan_amount, state, funded_amount, TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) AS term,
    coalesce(int_rate, stats.int_rate_mean) AS int_rate, grade, {issue_date_sql('issue_date')} AS issue_date, pymnt_plan
  FROM decoded, stats WHERE loan_id IS NOT NULL),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY kafka_partition, kafka_offset) AS rn FROM t)
           WHERE rn = 1 AND loan_id NOT IN (SELECT loan_id FROM loan_extract WHERE loan_id IS NOT NULL))
SELECT c.loan_id, c.customer_id, c.emp_title, c.emp_length, {log_sql('c.annual_inc')} AS annual_inc,
  {log_sql('c.annual_inc_joint')} AS annual_inc_joint, c.zip_code, c.addr_state, {log_sql('c.avg_cur_bal')} AS avg_cur_bal,
  {log_sql('c.tot_cur_bal')} AS tot_cur_bal, {log_sql('c.loan_amount')} AS loan_amount, c.state,
  {log_sql('c.funded_amount')} AS funded_amount, c.term, c.int_rate, c.grade, c.issue_date, c.pymnt_plan,
  trim(lower(c.description), {EDGE_WS}) AS description, CAST(month(c.issue_date) AS INTEGER) AS month_number,
  c.annual_inc >= c.loan_amount AS salary_can_cover, {letter_sql('c.grade')} AS letter_grade,
  {log_sql(installment_sql('c.loan_amount', 'c.int_rate', 'c.term'))} AS installment_per_month,
  CAST(coalesce(TRY_CAST(a.imputed AS INTEGER), -1) AS INTEGER) AS addr_state_encoded,
  CAST(coalesce(TRY_CAST(s.imputed AS INTEGER), -1) AS INTEGER) AS state_encoded,
  CAST(coalesce(TRY_CAST(l.imputed AS INTEGER), -1) AS INTEGER) AS letter_grade_encoded,
  {", ".join(f"{indicator_sql('c.' + src, lvl)} AS {src}_{lvl}" for src, lvls in SERVING_LEVEL_SQL.items() for lvl in lvls)}
FROM firsts c
LEFT JOIN encoding_lookup a ON a."column" = 'addr_state' AND a.original = c.addr_state
LEFT JOIN encoding_lookup s ON s."column" = 'state' AND s.original = c.state
LEFT JOIN encoding_lookup l ON l."column" = 'letter_grade' AND l.original = {letter_sql('c.grade')}"""

LOAN_STREAM_CAPTURE_SQL = f"""WITH {FEED_CTE}
SELECT (SELECT count(*) FROM k WHERE NOT is_marker) AS messages_received, (SELECT count(*) FROM decoded) AS loans_decoded,
  (SELECT count(DISTINCT loan_id) FROM decoded WHERE loan_id IS NOT NULL
     AND loan_id NOT IN (SELECT loan_id FROM loan_extract WHERE loan_id IS NOT NULL)) AS loans_appended"""
