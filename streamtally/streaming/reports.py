"""Publish leaderboard reports as tables and as text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from streamtally.functions.report_text import (
    BAR_WIDTH,
    format_bar_line,
    format_ranking_line,
    format_best_worst_line,
    format_totals_line,
)
from streamtally.functions.times import utc_now
from streamtally.operators.leaderboard import build_report
from streamtally.operators.ranking import DEFAULT_TOP_K
from streamtally.sources.locations import Location
from streamtally.sources.outputs import AppendTable, KeyedTable

TALLY_SCHEMA = "label string, attempts bigint, successes bigint"
REPORT_SCHEMA = (
    f"section string, place bigint, {TALLY_SCHEMA}, failures bigint, success_pct double,"
    " fail_pct double, bar_len int"
)
NO_DATA = "(no data yet)"

logger = logging.getLogger(__name__)


class ReportSink:
    """A sink that writes numbered reports to a folder.

    ``standings`` holds the full counts behind the latest report, ``reports`` the rows of every
    report, and ``text`` one file per report. The text is also logged.
    """

    def __init__(
        self, folder: Location, k: int = DEFAULT_TOP_K, width: int = BAR_WIDTH
    ) -> None:
        self.k, self.width = k, width
        self.standings = KeyedTable(folder / "standings", TALLY_SCHEMA, ["label"])
        self.reports = AppendTable(
            folder / "reports",
            f"report_no bigint, report_at timestamp_ntz, {REPORT_SCHEMA}",
            batch_column="report_no",
        )
        self._texts = folder / "text"

    def publish(self, counts: DataFrame, report_no: int) -> None:
        """Write the counts, then build all report sections from that snapshot for consistency."""
        self.standings.replace(counts, report_no)
        self.reports.append(
            self._from_standings().withColumn("report_at", utc_now()), report_no
        )
        filename = f"report-{report_no:012d}.txt"
        if not (self._texts / filename).exists():
            text = render_report(self.reports.read_batch(report_no), self.k, self.width)
            self._texts.add_text(filename, text)
            logger.info("Report %d\n%s", report_no, text)

    def latest(self) -> DataFrame:
        """Return the rows of the latest report, or a report for empty input if none exists yet."""
        report_nos = [int(report_no) for report_no in self.reports.batches()]
        if not report_nos:
            return self._from_standings()
        return self.reports.read_batch(max(report_nos)).drop("report_no", "report_at")

    def latest_text(self) -> str:
        """Return the text of the latest report."""
        filenames = self._texts.names()
        if not filenames:
            return render_report(self.latest(), self.k, self.width)
        return (self._texts / filenames[-1]).read_text()

    def _from_standings(self) -> DataFrame:
        return build_report(self.standings.read(), "label", self.k, self.width)


def render_report(
    sections: DataFrame, k: int = DEFAULT_TOP_K, width: int = BAR_WIDTH
) -> str:
    """Render a single report, which has at most ``k + 3`` rows, as text."""
    section = col("section")
    count_cols = ("attempts", "successes")
    line = (
        when(section == "overall", format_totals_line(*count_cols))
        .when(section == "top", format_ranking_line("label", *count_cols))
        .otherwise(format_best_worst_line("label", *count_cols))
    )
    bar = format_bar_line("label", *count_cols, "bar_len", width)
    rows = sections.select(
        "place", "section", line.alias("line"), bar.alias("bar")
    ).take(k + 3)
    top_rows = sorted(row for row in rows if row.section == "top")
    line_by_section = {row.section: row.line for row in rows}
    lines = [
        f"Overall: {line_by_section['overall']}",
        f"Most successful:  {line_by_section.get('best', NO_DATA)}",
        f"Least successful: {line_by_section.get('worst', NO_DATA)}",
        "",
        f"Top {k} by successes:",
        *([row.line for row in top_rows] or [NO_DATA]),
        "",
        *(row.bar for row in top_rows),
    ]
    return "\n".join(lines).rstrip("\n") + "\n"
