import datetime as dt
import json
import urllib.parse

from oracle import assert_matches_sql
from tierkit.plans import report_revisions
from tierkit.plans.report_revisions import fetched_dates, report_changes

HEADER = ["Date", "Campaign ID", "Impressions", "Clicks", "Cost", "Conversions"]
SCHEMA = (
    "request_id long, page_no int, attempt int, status int, fetched_at timestamp_ntz, url string, next_url string,"
    " data array<array<string>>"
)


def page(request_id, day, start, end, rows, query="q"):
    """A made-up one-page report of a request sent on a day of May."""
    asked = {"query_id": query, "start_date": f"{start:02}/05/2024", "end_date": f"{end:02}/05/2024"}
    url = "https://report.invalid/?json=" + urllib.parse.quote(json.dumps(asked))
    return (request_id, 1, 1, 200, dt.datetime(2024, 5, day), url, None, [HEADER, *rows])


def row(day, campaign, clicks="5", cost="1.10", impressions="10", conversions="0.5"):
    return [f"2024-05-{day:02}", campaign, impressions, clicks, cost, conversions]


def test_changes_match_sql(spark, data_dir):
    assert_matches_sql(
        report_revisions.report_revision_changes(spark, data_dir), report_revisions.REPORT_REVISION_CHANGES_SQL, data_dir
    )


def test_a_date_is_compared_with_the_latest_fetch_that_covers_it(spark):
    pages = [page(1, 20, 1, 3, []), page(2, 21, 3, 4, []), page(3, 22, 2, 4, []), page(4, 23, 2, 2, [], "other"), page(5, 20, 1, 1, [])]
    found = fetched_dates(spark.createDataFrame(pages, SCHEMA)).filter("query_id = 'q'").collect()
    assert {(r.request_id, r.date[-2:]): r.previous_request_id for r in found} == {
        (1, "01"): None, (1, "02"): None, (1, "03"): None, (2, "03"): 1, (2, "04"): None,
        (3, "02"): 1, (3, "03"): 2, (3, "04"): 2, (5, "01"): 1,
    }


def test_added_removed_and_revised_rows(spark):
    first = [row(1, "same"), row(1, "gone"), row(1, "twice", "2"), row(1, "twice", "3"), row(1, None, cost=""), row(9, "outside")]
    second = [row(1, "same", cost="1.1"), row(1, "twice", "5", "2.20", "20", "1"), row(1, "new", "n/a"), row(1, None, cost="0.2")]
    pages = spark.createDataFrame([page(1, 20, 1, 2, first), page(2, 21, 1, 2, second), page(3, 22, 1, 2, second)], SCHEMA)
    found = {r.campaign_id: tuple(r)[3:] for r in report_changes(pages).collect()}
    assert found == {
        "gone": (2, 1, "removed", -10, -5, -1.1, -0.5),
        "new": (2, 1, "added", 10, 0, 1.1, 0.5),
        None: (2, 1, "revised", 0, 0, 0.2, 0.0),
    }
