"""Reports on small exports and documents, with the expected rows written out."""

from datetime import date

import pytest

from tests.helpers import base_row, raw_frame
from tidybill import schema as S
from tidybill.plans import jobs


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Made-up lines: two good ones, and one whose time, usage and cost cannot be read."""
    rows = [base_row(Resource_ID="i-0a1b2c3d", Ticket_Text="ask x@y.com"),
            base_row(Account="ACCT-2", TS="2025-03-04 11:00:00", Usage="300", Resource_ID="i-0a1b2c3d", Ticket_Text="ask the team"),
            base_row(Account="ACCT-2", TS="junk", Usage="na", Cost="abc", Region=None, Ticket_Text="by Mr Gupta")]
    folder = str(tmp_path_factory.mktemp("export"))
    raw_frame(spark, rows).drop(S.COPY_ID).write.parquet(f"{folder}/usage_raw.parquet")
    return lambda job, **options: [tuple(r) for r in job(spark, folder, **options).collect()]


def test_parse_failures_count_present_cells_only(export):
    assert sorted(export(jobs.parse_failure_counts)) == [
        ("Cost", 3, 2, 1, 1 / 3), ("FX_Rate", 3, 3, 0, 0.0), ("Log_Skew_Seconds", 0, 0, 0, None), ("TS", 3, 2, 1, 1 / 3), ("Usage", 3, 2, 1, 1 / 3)]


def test_nulls_of_the_clean_table_are_ranked(export):
    got = export(jobs.clean_table_null_report)
    nulls = {name: n for name, n, _ in got}
    assert set(nulls) == set(S.CLEAN_COLUMNS) and (nulls["Usage_Seconds"], nulls["Account_Clean"]) == (1, 0)
    assert [rank for *_, rank in sorted(got, key=lambda r: (-r[1], r[0]))] == list(range(1, len(got) + 1))


def test_sampled_times_repeat_with_their_seed(export):
    drawn = export(jobs.sample_timestamps, n=2)
    assert len(set(drawn)) == 2 and sorted(drawn) == sorted(export(jobs.sample_timestamps, n=2))
    assert len(export(jobs.sample_timestamps, n=9)) == 3
    assert len({tuple(export(jobs.sample_timestamps, n=1, seed=seed)) for seed in range(12)}) > 1


def test_estimates_are_exact_on_few_rows(export):
    assert sorted(export(jobs.approx_distinct_accounts), key=str) == [("us-east-1", 2, 2), (None, 1, 1)]
    assert export(jobs.approx_usage_quantiles) == [("VM-STD-2", 2, 100, 300, 300)]
    assert sorted(export(jobs.approx_daily_resources)) == [(a, date(2025, 3, 4), 1, 1) for a in ("ACCT-1", "ACCT-2")]


def test_audit_shows_watched_texts_in_line_order(export):
    assert export(jobs.pii_audit_sample) == [("f1.xlsx", 1, "ask x@y.com", "ask ***@***.***"), ("f1.xlsx", 3, "by Mr Gupta", "by [MASKED]")]
    assert [r[1] for r in export(jobs.pii_audit_sample, k=1)] == [1]


def test_document_audit_counts_each_rule_after_the_one_before(spark, tmp_path):
    texts = ["mail a.b@x.org, call 98765 43210, from Anna Lee", "at @ home, by Bob Ray", "nothing here", None]  # made up
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.pii_audit_documents(spark, str(tmp_path)).collect())
    assert got == [(0, 1, 1, 1, False), (1, 0, 0, 1, True)]
