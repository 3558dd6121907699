"""Jobs give the same rows however feeds and tables are stored, restarted or written by hand."""

import pytest
from pyspark.sql import functions as F

from lendwise.jobs import batch, streams
from lendwise.operators.encode import collect_levels, decode_one_hot, fit_levels, one_hot
from lendwise.operators.stats import binned_counts
from lendwise.plans.transform import fixed_indicators
from lendwise.functions import parse_issue_date
from lendwise.sources.files import read_csv, read_table, write_csv
from lendwise.workspace import Workspace


# Made-up messages, most of them broken on purpose.
MESSAGES = [
    ('{"Loan Id": 1, "Emp Title": NaN, "Int Rate": NaN}', True), ('  {"Loan Id": 2}\n', True),
    ("", False), ("   ", False), ('{"Loan Id": 3} tail', False), ('{"Loan Id": 4}{"Loan Id": 5}', False),
    ('{"Loan Id": 6}, {"Loan Id": 7}', False), ("{'Loan Id': 8}", False), ('[{"Loan Id": 9}]', False), ("17", False),
    ('{"Loan Id": 10', False), (None, False), ("null", False), ('{"Loan Id": 11}] tail', False), ('{"Loan Id": 12}, {}', False),
]


def test_indicators_match_both_spellings_and_levels_may_hold_dots(spark):
    rows = spark.createDataFrame([("Late (16-30 days)",), ("Late 16-30 days",), ("Current",)], "loan_status string").selectExpr(
        "loan_status", "'RENT' AS home_ownership", "'Verified' AS verification_status", "'car' AS purpose", "'joint' AS type")
    late = [r[0] for r in rows.select(*fixed_indicators()).select("loan_status_late_16_30_days").collect()]
    assert late == [True, True, False]
    dotted = spark.createDataFrame([("v1.5",), ("v`2",), (None,)], "loan_status string")
    levels = collect_levels(fit_levels(dotted, ["loan_status"]))
    decoded = one_hot(dotted, levels).select(decode_one_hot("loan_status", levels["loan_status"])).collect()
    assert [r[0] for r in decoded] == ["v1.5", "v`2", None]


def test_more_levels_than_a_thousand(spark):
    rows = spark.range(1200).select(F.concat(F.lit("p"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("purpose"))
    assert len(collect_levels(fit_levels(rows, ["purpose"]))["purpose"]) == 1200


def test_days_have_one_or_two_digits(spark):
    rows = spark.createDataFrame([("7 July 2016",), ("07 July 2016",), ("007 July 2016",), ("31 February 2018",)], "d string")
    assert [str(r[0]) for r in rows.select(parse_issue_date("d")).collect()] == ["2016-07-07", "2016-07-07", "None", "None"]


def test_sample_is_the_same_for_one_file_and_four(spark, small_dir):
    work = Workspace(spark, name="sample-test")
    read_table(spark, small_dir, "loan_extract").repartition(4).write.parquet(work.path("loan_extract.parquet"))
    one, four = (sorted(map(str, batch.loan_sample(spark, d, 0.2).collect())) for d in (small_dir, work.path()))
    assert one and one == four


def test_value_just_below_the_bounds_is_counted(spark):
    values = spark.createDataFrame([("a", 0.1 - 1e-17), ("a", 0.0999999), ("a", 0.3)], "g string, value double")
    bounds = spark.createDataFrame([("a", 0.1, 0.3)], "g string, lo double, hi double")
    assert sum(r.n_values for r in binned_counts(values, "g", bounds, 4).collect()) == 3


def test_csv_keeps_control_characters(spark):
    work = Workspace(spark, name="csv-test")
    rows = spark.createDataFrame(list(enumerate(["\u0000", "", None, "a\u0000b", "null"])), "i int, t string")
    write_csv(rows, work.path("csv"))
    assert sorted(read_csv(spark, work.path("csv"), rows.schema).collect()) == rows.collect()


def test_quarantine_of_a_feed_in_files(spark):
    # Made-up feed: two files that overlap, one partition that goes on after its end marker.
    rows = [(1, 0, 0, '{"Loan Id": 1}'), (1, 0, 1, "{'Loan Id': 2}"), (1, 0, 2, "[1]"), (2, 0, 2, "[1]"), (2, 0, 3, '{"Loan Id": null}'),
            (2, 0, 4, '{"Loan Id": 1.5}'), (2, 0, 5, ""), (2, 0, 6, "NaN"), (2, 0, 7, '"EOF"'), (2, 0, 8, "after the end"),
            (1, 1, 0, '{"Loan Id": 3} x'), (1, 1, 1, '{"Loan Id": "4"}'), (1, 1, 2, "7"), (1, 1, 3, '{"Emp Title": NaN}')]
    work = Workspace(spark, name="quarantine-test")
    table = spark.createDataFrame(rows, "file_no long, kafka_partition long, kafka_offset long, msg_value string")
    table.repartition(2).write.parquet(work.path("loan_feed_files.parquet"))
    found = {(r.kafka_partition, r.kafka_offset): (r.file_no, r.reason) for r in streams.loan_feed_quarantine(spark, work.path()).collect()}
    assert found == {(0, 1): (1, "invalid_json"), (0, 2): (1, "not_an_object"), (0, 3): (2, "no_loan_id"), (0, 4): (2, "no_loan_id"),
                     (0, 5): (2, "invalid_json"), (0, 6): (2, "not_an_object"), (1, 0): (1, "invalid_json"),
                     (1, 1): (1, "no_loan_id"), (1, 2): (1, "not_an_object"), (1, 3): (1, "no_loan_id")}
