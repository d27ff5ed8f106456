"""Tests that regex-based extraction matches the output of an HTML parser."""

import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from fleetloom.monitoring.queries import stop_page_all_rows
from fleetloom.sources.pages import extract_stops
from tests.builders import MONDAY, make_stop_page, table
from tests.support import to_multiset


class PageOutlineParser(HTMLParser):
    """Collect a page's heading text and its table text, grouped by row and cell."""

    def __init__(self, html: str):
        super().__init__()
        self.headings = []
        self.tables = []
        self._texts = None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("h3", "td", "th"):
            self._texts = self.headings if tag == "h3" else self.tables[-1][-1]
            self._texts.append("")

    def handle_endtag(self, tag):
        if tag in ("h3", "td", "th"):
            self._texts = None

    def handle_data(self, data):
        if self._texts is not None:
            self._texts[-1] += data


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_extracted_rows_match_html_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for page in pq.read_table(f"{data_dir}/stop_pages.parquet").to_pylist():
        outline = PageOutlineParser(page["html"] or "")
        if page["status"] != 200 or len(outline.headings) != len(outline.tables):
            continue
        for trip_no, (heading, rows) in enumerate(
            zip(outline.headings, outline.tables)
        ):
            trip_id_match = re.search("[0-9]{9}", heading)
            for row_no, cells in enumerate(rows[1:], 1):
                row_key = page["page_id"], trip_no, row_no
                expected.append(
                    (*row_key, trip_id_match and int(trip_id_match[0]), cells)
                )
    assert (
        sorted(stop_page_all_rows(spark, data_dir).collect()) == sorted(expected) != []
    )


def test_cell_positions_are_configurable(spark):
    pages_df = table(
        spark,
        "stop_pages",
        [(1, MONDAY, 1, 200, make_stop_page((100000001, "U", 1, 44)))],
    )
    stops_df = extract_stops(pages_df, cells=(5, 4, 3))
    assert to_multiset(stops_df, "route_num", "direction", "service_key", "fault") == {
        (44, 1, "U", None): 1
    }
