"""Analyze job: run the standard queries on the stored marts and write a Markdown report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from menagerie.functions.markdown import format_table_cell, format_table_row
from menagerie.plans import reports
from menagerie.plans.marts import AGGREGATE
from menagerie.session import map_concurrently
from menagerie.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_FILE = "analytics_report.md"
REPORTED_MARTS = (
    AGGREGATE,
    "dim_creature",
    "fact_creature_stats",
    "bridge_creature_type",
)
REPORT_HEADER = "# Creature warehouse report\n\n> *Written by the analyze job from the current marts.*"
# Shown in place of the table when a section's query returns no rows.
NO_DATA_MESSAGE = "_No data available._"


@dataclass(frozen=True)
class ReportSection:
    """A report section, with a ranked query over the marts and a heading per displayed column."""

    title: str
    description: str
    answer: Callable[[Mapping[str, DataFrame]], DataFrame]
    headings: Mapping[str, str]


SECTIONS = (
    ReportSection(
        "Hardest-hitting type",
        "The type whose creatures, in any slot, have the highest average attack.",
        lambda marts: reports.top_attack_type(marts[AGGREGATE]),
        {
            "type_name": "Type",
            "total_creatures": "Total Creatures",
            "avg_attack": "Average Attack",
        },
    ),
    ReportSection(
        "Heaviest creatures",
        "The five creatures that weigh the most, each with its primary type.",
        lambda marts: reports.heaviest_creatures(
            reports.star_join(marts, "dim_creature")
        ),
        {
            "creature_name": "Creature",
            "weight": "Weight (hectograms)",
            "primary_type": "Primary Type",
        },
    ),
    ReportSection(
        "Attack against defense",
        f"The five most lopsided creatures among those with attack above {reports.STRONG_ATTACK}.",
        lambda marts: reports.attack_defense_ratio(
            reports.star_join(marts, "fact_creature_stats", "dim_creature")
        ),
        {
            "creature_name": "Creature",
            "primary_type": "Primary Type",
            "stat_attack": "Attack",
            "stat_defense": "Defense",
            "ratio": "Attack/Defense Ratio",
        },
    ),
)


def analyze(warehouse: Warehouse) -> list[list[str]]:
    """Write the report, overwriting any existing one, and return each section's table lines."""
    marts = warehouse.read_marts(REPORTED_MARTS)
    tables = map_concurrently(
        warehouse.spark,
        lambda section: render_markdown_table(section.answer(marts), section.headings),
        SECTIONS,
    )
    parts = [REPORT_HEADER]
    for number, (section, lines) in enumerate(zip(SECTIONS, tables), start=1):
        parts += [
            f"## {number}. {section.title}",
            f"*{section.description}*",
            "\n".join(lines),
        ]
    report_path = warehouse.reports / REPORT_FILE
    report_path.write_text("\n\n".join(parts) + "\n")
    logger.info("analyze: wrote %s", report_path)
    return tables


def render_markdown_table(
    ranked_df: DataFrame, headings: Mapping[str, str]
) -> list[str]:
    """Render a top-k result as Markdown table lines, ordered by ``rank_no``."""
    cells = (
        format_table_cell(col(name), ranked_df.schema[name].dataType)
        for name in headings
    )
    rows = sorted(ranked_df.select("rank_no", format_table_row(cells)).collect())
    if not rows:
        return [NO_DATA_MESSAGE]
    header_rows = (headings.values(), ["---"] * len(headings))
    return [f"| {' | '.join(row)} |" for row in header_rows] + [
        line for _, line in rows
    ]
